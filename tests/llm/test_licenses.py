import inspect
import textwrap

import pyspark
import pytest

from clicktide.llm import queries
from clicktide.llm.license_rules import ALL_RIGHTS_RESERVED, RULES, SENTENCES
from clicktide.llm.licenses import normalise_sentence, scan_licenses
from tests.llm import samples
from tests.llm.samples import index_by_id, generate_text

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "Licence: LGPLv2.1": "LGPL-2.1",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": (
        "CC-BY-4.0"
    ),
}


def format_as_comment(*names):
    wrapped = (
        textwrap.fill(SENTENCES[name][0], 50, break_on_hyphens=False) for name in names
    )
    return textwrap.indent("\n\n".join(wrapped), " * ")


def run_license_scan(spark, texts):
    return [
        row
        for _, row in sorted(
            index_by_id(scan_licenses(samples.corpus(spark, texts))).items()
        )
    ]


def test_every_rule_matches_its_sentences_wrapped_in_a_comment(spark):
    texts = [
        f"{generate_text(1, 9)}\n{format_as_comment(*rule.sentences)}\n{generate_text(2, 9)}"
        for rule in RULES
    ]
    assert [row.licenses for row in run_license_scan(spark, texts)] == [
        [rule.license] for rule in RULES
    ]


def test_detects_common_notices(spark):
    actual = [row.licenses for row in run_license_scan(spark, NOTICES)]
    assert actual == [[name] for name in NOTICES.values()]


def test_handles_multi_license_notices_and_wording_variants(spark):
    clauses = (
        SENTENCES[f"bsd_{name}"][-1] for name in ("source", "binary", "endorsement")
    )
    numbered_clauses = "".join(
        f"\n  ({number}) {clause}" for number, clause in enumerate(clauses, 1)
    )
    expected = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: ((GPL-2.0+ WITH Linux-syscall-note) OR Zlib) */": [
            "GPL-2.0",
            "Zlib",
        ],
        "Dual licensed under MIT and GPLv3.": ["GPL-3.0", "MIT"],
        "It is not released under MIT or Apache-2.0.": [],
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; see": [
            "CC-BY-SA-4.0"
        ],
        "(C) Ann. All rights reserved.\nThis program is free software; you can redistribute it\n"
        "and/or modify it under the terms of the GNU General Public License version 2 as\n"
        "published by the Free Software Foundation.": ["GPL-2.0"],
        SENTENCES["bsd_grant"][0] + numbered_clauses: ["BSD-3-Clause"],
    }
    assert [row.licenses for row in run_license_scan(spark, expected)] == list(
        expected.values()
    )


def test_detects_license_header_in_real_source_file(spark):
    (result,) = run_license_scan(spark, [inspect.getsource(pyspark)])
    assert (result.licenses, result.terms) == (["Apache-2.0"], "permissive")


def test_ignores_mentions_and_out_of_order_or_distant_sentences(spark):
    texts = [
        "This is not released under the MIT License.",
        "We discuss the Apache License, Version 2.0. Mit. Under mit.",
        format_as_comment("mit_condition", "mit_grant"),
        f"{format_as_comment('mit_grant')}\n{generate_text(1, 600)}\n{format_as_comment('mit_condition')}",
        *samples.EDGE_CASE_TEXTS,
    ]
    assert {
        (tuple(row.licenses), row.terms) for row in run_license_scan(spark, texts)
    } == {((), None)}


def test_reports_strictest_terms_from_end_of_long_text(spark):
    text = f"Released under the MIT License.\n{generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0."
    docs = samples.with_clashing_columns(
        samples.corpus(spark, [text]), "licenses", "terms", "x"
    )
    actual = scan_licenses(docs.union(docs)).select("licenses", "terms", "x").collect()
    assert actual == [(["CC-BY-NC-4.0", "MIT"], "non_commercial", "extra")] * 2


def test_normalised_sentences_do_not_collide():
    normalised = {
        (normalise_sentence(text), name)
        for name, texts in SENTENCES.items()
        for text in texts
    }
    assert len(dict(normalised)) == len(normalised)


def test_query_finds_exactly_the_declared_licenses(spark, medium_tables):
    rows_by_id = index_by_id(queries.document_licenses(spark, medium_tables))
    for doc in samples.read_table_rows(medium_tables, "documents"):
        expected = {name for notice, name in NOTICES.items() if notice in doc["text"]}
        assert rows_by_id[doc["doc_id"]].licenses == sorted(expected)


@pytest.mark.parametrize("banned", ["Python", "Arrow", "Exchange"])
def test_scan_plan_has_no_udf_or_shuffle(spark, small_tables, capsys, banned):
    scan_licenses(queries.DOCUMENTS.read(spark, small_tables)).explain()
    assert banned not in capsys.readouterr().out


def test_handles_empty_table(spark):
    assert run_license_scan(spark, []) == []
