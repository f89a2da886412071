"""Extract the main text of web pages using a CRF that labels each block as content or boilerplate."""

from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import cache
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmill.llm.frames import collect_training_sample, sanitize_text
from promptmill.llm.webpages.blocks import Page, parse_page
from promptmill.llm.webpages.crf import ChainModel
from promptmill.llm.webpages.examples import generate_example_pages
from promptmill.llm.webpages.features import extract_block_features


def extract_main_text(
    pages_df: DataFrame,
    html_col: str = "html",
    model: ChainModel | None = None,
    separator: str = " ",
) -> DataFrame:
    """Add a ``text`` column with each page's main content. Runs row by row, without a shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed. The remaining
    blocks, including the headline, are joined with ``separator`` in document order, with HTML entities decoded
    and whitespace collapsed. Null HTML and pages with no main content yield an empty string; truncated pages
    yield partial text. Pass a ``model`` from ``fit_extractor`` to override the default, which is trained on the
    built-in examples.
    """
    model = model or default_extractor()

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (
                separator.join(extract_main_blocks(model, html.as_py()))
                for html in html_batch
            ),
            pa.string(),
        )

    return pages_df.withColumn("text", extract_text_udf(sanitize_text(html_col)))


def fit_extractor(labelled_df: DataFrame, max_pages: int = 1000) -> ChainModel:
    """Train an extractor on up to ``max_pages`` rows of ``html`` and ``main_text`` (one line per block)."""
    return _fit_chain_model(
        collect_training_sample(
            labelled_df.select("html", "main_text").dropna(), max_pages
        )
    )


@cache
def default_extractor() -> ChainModel:
    return _fit_chain_model(generate_example_pages(800))


def extract_main_blocks(model: ChainModel, html: str) -> list[str]:
    page = parse_page(html)
    return [
        block.text
        for block in compress(page.blocks, model.decode(extract_block_features(page)))
    ]


def _fit_chain_model(examples: Iterable[tuple[str, str]]) -> ChainModel:
    pages = [(parse_page(html), main_text) for html, main_text in examples]
    return ChainModel.fit(
        [extract_block_features(page) for page, _ in pages],
        [_label_blocks(*example) for example in pages],
    )


def _label_blocks(page: Page, main_text: str) -> list[bool]:
    """Label blocks by aligning them with ``main_text`` lines, to avoid matching menu items that repeat the headline."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [False] * len(page.blocks)
    alignment = SequenceMatcher(
        a=[block.text for block in page.blocks], b=lines, autojunk=False
    )
    for start, _, size in alignment.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels
