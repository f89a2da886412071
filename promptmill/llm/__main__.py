from promptmill.cli import main
from promptmill.llm import jobs

main(modules=[jobs])
