"""Test the license scanner's filtered join against a brute-force comparison of all blocks and templates."""

import random

import pytest

from starcast.llm.license_templates import PHRASES, TEMPLATES
from starcast.llm.licenses import scan_licenses
from starcast.llm.queries import license_labels
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.mark.parametrize("percent", [90, 60, 100])
def test_filters_have_no_false_negatives(spark, percent):
    # Deliberately corrupt the notices by dropping words, mixing in words from another template and shuffling.
    rng = random.Random(percent)
    notices = [text.split() for texts in TEMPLATES.values() for text in texts]

    def make_corrupted_notice():
        words = [
            word for word in rng.choice(notices) if rng.random() < 0.9
        ] + rng.choice(notices)[:2]
        return " ".join(rng.sample(words, len(words))) + "."

    blocks = {
        doc_id: [make_corrupted_notice() for _ in range(4)] for doc_id in range(100)
    }
    docs = documents(
        spark, {doc_id: "\n".join(lines) for doc_id, lines in blocks.items()}
    )
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(docs, containment_percent=percent).collect()
    }
    assert matches_by_doc == {
        doc_id: brute_force.find_template_matches(blocks[doc_id], TEMPLATES, percent)
        for doc_id in blocks
    }
    assert sum(map(len, matches_by_doc.values())) > 100


def test_finds_all_phrase_positions_in_edge_case_and_duplicate_rows(spark):
    texts = EDGE_CASE_TEXTS | {
        -1: "CC-BY cc cc\nby. All rights.\nreserved",
        -2: "cc",
        None: f"{EDGE_CASE_TEXTS[12]} CC BY",
    }
    docs = with_conflicting_columns(documents(spark, [*texts.items()] * 2))
    expected = [
        (
            doc_id,
            len(brute_force.plain_words(text)),
            brute_force.find_phrase_positions(text, PHRASES),
            [],
        )
        for doc_id, text in texts.items()
    ]
    actual = scan_licenses(docs).collect()
    assert len(actual) == len(expected) and all(row in actual for row in expected)


def test_job_combines_template_and_phrase_labels(spark, tmp_path):
    texts = {
        1: "Licensed under CC BY-NC 4.0.\nAll rights reserved",
        2: "Permission is hereby granted,\r\nfree of charge, to any person obtaining\na copy of this work and "
        "associated documentation files",
        3: "Mit Gruß.\nLicensed under the Apache License, Version 2.0.",
        4: None,
    }
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1),
        (2, 20, 0, None, None, "", "mit", 18 / 19),
        (3, 10, 0, None, None, "", "apache-2.0", 1),
        (4, 0, 0, None, None, "", "", 0),
    ]
    assert_rows(license_labels(spark, str(tmp_path)), expected)
