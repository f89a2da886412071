"""Tests for license scanning against a brute-force comparison of every passage with every template."""

import re
from importlib.resources import files
from itertools import pairwise

import pytest

from promptmill.llm import jobs
from promptmill.llm.filtering.license_templates import TEMPLATES
from promptmill.llm.filtering.licenses import scan_licenses
from tests.llm.support import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.helpers import assert_rows_equal, get_executed_plan, records

# A synthetic source file header with a fictional copyright holder.
HEADER = """/*
 * Copyright (c) 2020 Nobody
 *
 * This library is free software; you can redistribute it and/or modify
 * it under the terms of the GNU Lesser General Public Licence as published by
 * the Free Software Foundation; either version 2.1 of the Licence, or
 * (at your option) any later version.
 */
int main() {}"""


def bigrams(text: str) -> set:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


TEMPLATE_BIGRAMS = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]


def reference_scan(text: str) -> tuple:
    matches = []
    for passage in {
        text,
        *re.split(r"\n[^\w\n]*\n", text),
        *text.split("\n"),
        *re.split(r"[.!?]\s", text),
    }:
        passage_bigrams = bigrams(passage)
        overlaps = (
            (
                len(passage_bigrams & template),
                len(passage_bigrams) + len(template),
                name,
            )
            for name, template in TEMPLATE_BIGRAMS
        )
        neg_dice, neg_shared, name = min(
            (-2 * shared / total, -shared, name) for shared, total, name in overlaps
        )
        if -neg_dice >= 0.8:
            matches.append((neg_shared, neg_dice, name))
    names = ",".join(dict.fromkeys(name for *_, name in sorted(matches)))
    return (min(matches)[2], -min(matches)[1], names) if matches else (None, None, "")


def test_pruned_scan_matches_brute_force_without_python_udfs(spark, sample_dir):
    scanned_df = jobs.document_licenses(spark, sample_dir)
    expected = [
        (row["doc_id"], *reference_scan(row["text"]))
        for row in records(sample_dir, "documents")
    ]
    assert len({row[1] for row in expected}) > 4 and not re.search(
        "Python|InArrow", get_executed_plan(scanned_df)
    )
    assert_rows_equal(scanned_df, expected)


def test_detects_notices_at_any_position(spark):
    cases = {
        None: [],
        "": [],
        "license": [],
        "My driving license was released under the counter.": [],
        "This work is licensed under the Unheard Of License.": [],
        HEADER: ["LGPL-2.1"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        f"{make_random_text(1, 50_000)}. LICENSED under cc by-nc 4.0! {make_random_text(2, 9)}": [
            "CC-BY-NC-4.0"
        ],
        "All rights reserved.\nReleased under the MIT License.\n"
        * 2: ["MIT", "LicenseRef-All-Rights-Reserved"],
    }
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text) for text in cases] * 2)
        )
    )
    assert "Exchange" not in get_executed_plan(scanned_df)
    assert_rows_equal(
        scanned_df.select("text", "matches.license"), [*cases.items()] * 2
    )


def test_custom_templates_match_at_threshold_and_break_ties_by_name(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, "a b c"),
            (2, "a b"),
            (3, "a b c d e"),
            (4, "a b c d e f"),
            (5, "a b c e f"),
        ],
    )
    scanned_df = scan_licenses(
        documents_df, templates=[("second", "A b c d"), ("first", "a, b, c, d")]
    )
    expected = [
        (1, "first", 0.8),
        (2, None, None),
        (3, "first", 1.0),
        (4, "first", 1.0),
        (5, None, None),
    ]
    assert_rows_equal(scanned_df.select("doc_id", "license", "dice"), expected)
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents_df, templates=[("short", "MIT")])


def test_detects_notices_inside_longer_sentences(spark):
    # The notices and copyright holders are fictional.
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    cc_notice = "a Creative Commons Attribution-NonCommercial 4.0 International License"
    cases = {
        "This code is released under the MIT License.": ["MIT"],
        "Released under the MIT License, see LICENSE for details.": ["MIT"],
        "Photo by Kim Lee, licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Copyright 2020 Acme Inc, all rights reserved.": [all_rights_reserved],
        f"Unless noted this work is licensed under {cc_notice} by its authors": [
            "CC-BY-NC-4.0"
        ],
        "Code is released under the MIT License and art is licensed under the GPLv3 only": [
            "MIT",
            "GPL-3.0",
        ],
        f"{make_random_text(1, 90)} {' '.join(HEADER.replace('version.', 'version').split())} {make_random_text(2, 90)}": [
            "LGPL-2.1"
        ],
        "Acme has all rights reserved and " * 3000: [all_rights_reserved],
        "We heard that this work is licensed under the Unheard Of License today": [],
        "Ask a lawyer about the GNU Lesser General Public License, version 2.1 before you go on": [],
    }
    scanned_df = scan_licenses(
        make_documents_df(spark, [(None, text) for text in cases])
    )
    assert_rows_equal(scanned_df.select("text", "matches.license"), cases.items())


def test_window_search_matches_exhaustive_sliding_window(spark):
    template_text, texts = make_random_text(0, 30), []
    for step in range(2, 32):
        edited = " ".join(
            "other" if i % step == step - 1 else word
            for i, word in enumerate(template_text.split())
        )
        texts.append(
            f"{make_random_text(step, 40)} {edited} {make_random_text(-step - 50, 40)}"
        )

    def get_best_dice(text: str) -> float | None:
        words = text.split()
        template_bigrams = bigrams(template_text)
        windows = (
            bigrams(" ".join(words[start : start + 30]))
            for start in range(len(words) - 29)
        )
        dice = max(
            2 * len(window & template_bigrams) / (len(window) + len(template_bigrams))
            for window in windows
        )
        return dice if dice >= 0.8 else None

    scanned_df = scan_licenses(
        make_documents_df(spark, list(enumerate(texts))),
        templates=[("own", template_text)],
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "dice"), enumerate(map(get_best_dice, texts))
    )


def read_license_text(name: str) -> str:
    return (
        files("promptmill.llm.filtering") / "license_texts" / f"{name}.txt"
    ).read_text(encoding="utf-8")


def test_detects_full_license_texts_standalone_and_embedded(spark):
    names = "MIT ISC Apache-2.0 BSD-2-Clause BSD-3-Clause MPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 CC0-1.0".split()
    texts = [
        (name, read_license_text(name))
        for name in [*names, "CC-BY-SA-4.0", "Unlicense"]
    ]
    texts.append(
        ("Apache-2.0", read_license_text("Apache-2.0").partition("APPENDIX")[0])
    )
    texts += [
        (
            name,
            f"{make_random_text(1, 1000)} {' '.join(text.split())} {make_random_text(2, 1000)}",
        )
        for name, text in texts
    ]
    scanned_df = scan_licenses(
        make_documents_df(
            spark, [(None, text, name) for name, text in texts]
        ).checkpoint()
    )
    assert_rows_equal(
        scanned_df.select("source", "license", "dice"),
        [(name, name, 1.0) for name, _ in texts],
    )


def test_distinguishes_full_texts_of_similar_licenses(spark):
    # Synthetic stand-ins: each is the text of a similar license with the target license's name substituted.
    affero = (
        read_license_text("GPL-3.0")
        .replace("GNU General", "GNU Affero General")
        .partition("END OF TERMS")[0]
    )
    purpose = "specifically designed to ensure cooperation with the community in the case of network server software"
    texts = {
        "AGPL-3.0": affero.replace(
            "other kinds of works.", f"other kinds of works, {purpose}.", 1
        )
    }
    terms = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    for code in ("BY", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        title = "-".join(terms[part] for part in code.split("-"))
        texts[f"CC-{code}-4.0"] = read_license_text("CC-BY-SA-4.0").replace(
            "Attribution-ShareAlike", title
        )
    scanned_df = scan_licenses(
        make_documents_df(spark, [(None, text, name) for name, text in texts.items()])
    )
    assert_rows_equal(
        scanned_df.select("source", "matches.license"),
        [(name, [name]) for name in texts],
    )
