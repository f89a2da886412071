"""Command-line interface: ``python -m promptmill list`` and ``python -m promptmill run JOB DATA_DIR``."""

import argparse
import ast
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from promptmill import plans
from promptmill.models.hosted import (
    configured_chat_model,
    get_configured_embedder,
    is_configured,
)
from promptmill.models.tokenizers import subword_tokenizer
from promptmill.session import build_session
from promptmill.sources.stored import JobOutput

Job = Callable[..., DataFrame]


def find_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Return the jobs exported by ``modules``, keyed by name. Defaults to all modules in ``promptmill.plans``."""
    if not modules:
        modules = [
            import_module(info.name)
            for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def run_job(spark: SparkSession, job: Job, arguments: argparse.Namespace) -> DataFrame:
    """Run a job with the given options and any hosted services configured in the session."""
    job_params = inspect.signature(job).parameters
    options = {name: _parse_literal(value) for name, value in arguments.option}
    if is_configured(spark, "chat"):
        options.update(
            dict.fromkeys(
                job_params.keys() & {"model", "router"}, configured_chat_model(spark)
            )
        )
    if is_configured(spark, "embedding") and "embedder" in job_params:
        options["embedder"] = get_configured_embedder(spark)
    if arguments.vocabulary and "tokenizer" in job_params:
        options["tokenizer"] = subword_tokenizer(arguments.vocabulary)
    if "output_dir" in job_params:
        return job(spark, arguments.data_dir, arguments.output_dir, **options)
    result = job(spark, arguments.data_dir, **options)
    return (
        JobOutput(spark, arguments.output_dir).table("result").replace(result)
        if arguments.output_dir
        else result
    )


def parse_arguments(
    argv: Sequence[str] | None, jobs: dict[str, Job]
) -> argparse.Namespace:
    """Parse command-line arguments, rejecting unknown job options before Spark starts."""
    parser = argparse.ArgumentParser(prog="promptmill")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    run_parser = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its tables; give it again to resume"
    )
    run_parser.add_argument(
        "--vocabulary", help="a tokenizer's JSON file, for jobs that count tokens"
    )
    run_parser.add_argument("--master", help="the Spark master, such as local[8]")
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument(
        "--option",
        help="a keyword argument of the job, such as k=8",
        **key_value_kwargs,
    )
    run_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    arguments = parser.parse_args(argv)
    if arguments.command == "run":
        valid_options = inspect.getfullargspec(jobs[arguments.job]).kwonlyargs
        for name, _ in arguments.option:
            if name not in valid_options:
                run_parser.error(
                    f"{arguments.job} has no option {name!r}; it has {valid_options}"
                )
    return arguments


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    jobs = find_jobs(modules)
    arguments = parse_arguments(argv, jobs)
    if arguments.command == "list":
        sys.stdout.write(
            "".join(
                f"{name:28} {inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in jobs.items()
            )
        )
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("promptmill").setLevel(logging.INFO)
    with build_session(arguments.master, dict(arguments.conf)) as spark:
        run_job(spark, jobs[arguments.job], arguments).show(truncate=48)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_literal(text: str) -> object:
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text
