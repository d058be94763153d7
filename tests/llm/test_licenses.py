"""Tests for license detection. The copyright holders named here are fictional."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_text_df,
    read_rows,
    run_sql,
    with_edge_case_rows,
    write_input_tables,
)
from tillwise.llm import queries, queries_sql
from tillwise.llm.licenses import UNKNOWN_WORD_ID, TemplateAutomaton, scan_licenses

BSD = """Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#  1. Redistributions of source code must retain the above copyright notice, this list of
#     conditions and the following disclaimer.
#  *  Redistributions in binary form must reproduce the above copyright notice, this list of
#     conditions and the following disclaimer in the documentation and/or other materials provided
#     with the distribution. {}
# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY"""
ENDORSEMENT = """3. Neither the name of {} nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

NOTICES = {
    BSD.format(""): "bsd-2-clause",
    BSD.format(ENDORSEMENT.format("Nobody & Sons, Ltd.")): "bsd-3-clause",
    BSD.format(ENDORSEMENT.format("word " * 13)): "",
    BSD.format("").replace("must retain", "need not retain"): "",
    "Released under the MIT License.": "mit",
    "Released under a bridge near MIT. License plates vary.": "",
    "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "It is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Copyright (c) 2001 N. O. Body. All rights reserved.": "copyright,reserved",
    "all rights": "",
    "reserved": "",
}

# Generates pairs of a template and an equivalent regex over single-letter words.
TEMPLATES = st.recursive(
    st.sampled_from([("a", "a"), ("B,", "b"), ("<x:1>", "."), ("<x:3>", ".{1,3}")]),
    lambda inner: st.one_of(
        inner.map(lambda pair: (f"[{pair[0]}]", f"(?:{pair[1]})?")),
        st.builds(
            lambda a, b: (f"{{{a[0]}|{b[0]}}}", f"(?:{a[1]}|{b[1]})"), inner, inner
        ),
        st.builds(lambda a, b: (f"{a[0]} {b[0]}", a[1] + b[1]), inner, inner),
    ),
    max_leaves=8,
)


@settings(database=None, deadline=None, max_examples=400)
@given(TEMPLATES, st.text("abc", max_size=6))
def test_automaton_matches_equivalent_regex(template, text):
    markup, pattern = template
    vocabulary = {}
    automaton = TemplateAutomaton(f"start {markup} stop", vocabulary)
    word_ids = [
        vocabulary.get(word.encode(), UNKNOWN_WORD_ID)
        for word in ["start", *text, "stop"]
    ]
    assert bool(automaton.match(np.array(word_ids))) == bool(
        re.fullmatch(pattern, text)
    )


@pytest.mark.parametrize(
    "template", ["", "[a]", "<x:2> a", "a [b", "a {b|c]", "a | b", "a <x>"]
)
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template, {})


def test_mandatory_wording_must_match_exactly(spark):
    rows = with_edge_case_rows(list(NOTICES))
    result_df = scan_licenses(
        make_text_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    expected = [(doc_id, NOTICES.get(text, "")) for doc_id, text in rows]
    assert to_multiset(result_df.select("doc_id", "labels")) == to_multiset(expected)


def test_reports_match_positions_and_scores(spark):
    rows = enumerate(["so use it, or keep it, freely", "just cc by", "nothing"])
    result_df = scan_licenses(
        make_text_df(spark, rows), [("own", "use <what:4> [very] freely")]
    )
    template_row, phrase_row, unmatched_row = result_df.orderBy("doc_id").collect()
    assert list(map(tuple, template_row.matches)) == [("own", 1, 6, 2, False)]
    assert [template_row.score, phrase_row.score, unmatched_row.score] == pytest.approx(
        [2 / 3, 0.5, 0]
    )


def test_phrases_match_sql(spark, medium_dir, tmp_path):
    phrase_edge_cases = [
        "CC-BY cc_by cc cc by by",
        "cc\u00a0by écc by",
        "word " * 300_000 + "cc\nBY",
    ]
    reference_texts = [row["text"] for row in read_rows(medium_dir, "documents")]
    data_dir = write_input_tables(
        tmp_path, [*EDGE_CASE_TEXTS, *NOTICES, *phrase_edge_cases, *reference_texts]
    )
    expected = run_sql(data_dir, queries_sql.LICENSE_PHRASES)
    result_df = queries.license_findings(spark, data_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)
