"""Test license scanning on a synthetic source tree."""

import math
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_df
from tests.support import sorted_tuples
from tieout.llm.jobs import read_documents
from tieout.llm.license_texts import TEMPLATES
from tieout.llm.licenses import scan_licenses, detect_declared_licenses

SCHEMA = {"doc_id": pa.int64(), "path": pa.string(), "text": pa.string()}


def make_license_text(name, prefix=""):
    body = textwrap.fill(max(TEMPLATES[name], key=len), 70)
    return textwrap.indent(
        f"Copyright 2020 Example Ltd.\nAll rights reserved.\n\n{body}\n",
        prefix,
        lambda _: True,
    )


def make_source_tree_df(spark, files):
    return make_df(
        spark,
        SCHEMA,
        ((doc_id, path, text) for doc_id, (path, text) in enumerate(files)),
    )


def test_file_uses_declared_license_or_inherits_from_nearest_directory(spark):
    # (path, text, expected license, path of the file that declares the license)
    cases = [
        ("LICENSE", make_license_text("MIT"), "MIT", "LICENSE"),
        ("main.py", "print(1)", "MIT", "LICENSE"),
        ("./a//b/c/deep.py", None, "MIT", "LICENSE"),
        ("a/license.py", "def check(): ...", "MIT", "LICENSE"),
        (
            "lib/COPYING.txt",
            make_license_text("BSD-3-Clause"),
            "BSD-3-Clause",
            "lib/COPYING.txt",
        ),
        ("lib/COPYING", "See the other file.", "BSD-3-Clause", "lib/COPYING.txt"),
        ("lib/x/y.c", "", "BSD-3-Clause", "lib/COPYING.txt"),
        (
            "lib/x/two.c",
            make_license_text("BSD-2-Clause", " * ") + "int x;",
            "BSD-2-Clause",
            "lib/x/two.c",
        ),
        (
            "lib/x/own.py",
            make_license_text("Apache-2.0", "# ") + "import os",
            "Apache-2.0",
            "lib/x/own.py",
        ),
        (
            "library/z.c",
            "// SPDX-License-Identifier: GPL-2.0\nint z;",
            "GPL-2.0",
            "library/z.c",
        ),
        ("library/w.c", "Mit. The license plate is under the seat.", "MIT", "LICENSE"),
        ("closed/Licence.md", "Ask us first.", "NOASSERTION", "closed/Licence.md"),
        ("closed/secret.py", "x = 1", "NOASSERTION", "closed/Licence.md"),
        (
            "essay",
            "Some words.\n" * 200_000 + "By A. Person. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "essay",
        ),
        (None, "no path", None, None),
    ]
    result_df = scan_licenses(make_source_tree_df(spark, [case[:2] for case in cases]))
    assert [
        row[1:] for row in sorted_tuples(result_df, "doc_id", "license", "license_path")
    ] == [case[2:] for case in cases]
    assert result_df.filter("path = 'LICENSE'").first().all_licenses == [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ]


def test_each_template_matches_its_own_license(spark):
    named_templates = [
        (name, text) for name, texts in TEMPLATES.items() for text in texts
    ]
    result_df = detect_declared_licenses(make_source_tree_df(spark, named_templates))
    assert sorted_tuples(result_df.drop("all_licenses")) == [
        (doc_id, name, 1.0) for doc_id, (name, _) in enumerate(named_templates)
    ]


def test_similarity_matches_reference_tfidf_cosine(spark):
    templates = {
        "A": ["red red green blue"],
        "B": ["green blue black white"],
        "C": ["green blue black white"],
    }

    def tokenize(text):
        return re.findall(r"\w+", text.lower())

    def tfidf_vector(text):
        doc_freq = Counter(
            word for texts in templates.values() for word in set(tokenize(texts[0]))
        )
        weights = {
            w: (1 + math.log(n)) * (1 + math.log(3 / (doc_freq[w] or 1)))
            for w, n in Counter(tokenize(text)).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def expected_cosine(text, name):
        return pytest.approx(
            sum(
                weight * tfidf_vector(templates[name][0]).get(w, 0)
                for w, weight in tfidf_vector(text).items()
            )
        )

    texts = [
        "Red green, green and blue",
        "white black blue",
        "green blue and then many other words",
    ]
    result_df = detect_declared_licenses(
        make_source_tree_df(spark, [("file", text) for text in texts]),
        templates,
        similarity=0.5,
    )
    assert sorted_tuples(result_df.drop("all_licenses")) == [
        (0, "A", expected_cosine(texts[0], "A")),
        (1, "B", expected_cosine(texts[1], "B")),
    ]


def test_detects_all_corpus_notices_without_false_positives(spark, medium_dir):
    keywords = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU",
        "MIT": "MIT License",
    }
    keywords["LicenseRef-All-Rights-Reserved"] = "rights reserved"
    files_df = read_documents(spark, medium_dir).withColumnRenamed("source", "path")
    rows = sorted_tuples(files_df, "doc_id", "text")
    expected = [
        (doc_id, name)
        for doc_id, text in rows
        for name in keywords
        if keywords[name] in text
    ]
    assert (
        sorted_tuples(detect_declared_licenses(files_df), "doc_id", "own_license")
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    notice = "Released under the MIT License."
    rows = [(doc_id, "", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, "a", notice), (50, "a", notice), (None, "b", notice)]
    actual = sorted_tuples(
        scan_licenses(make_df(spark, SCHEMA, rows)), "license", "similarity"
    )
    assert actual == [(None, None)] * (len(EDGE_CASE_TEXTS) + 1) + [("MIT", 1.0)] * 2
    assert scan_licenses(make_source_tree_df(spark, [])).isEmpty()
    assert detect_declared_licenses(
        make_source_tree_df(spark, [(None, None)])
    ).isEmpty()
