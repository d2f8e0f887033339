"""All repositories, copyright holders and custom licences in these tests are fictitious."""

import math
import random
from collections import Counter

import pytest

from tests.llm.building import (
    create_df,
    make_text,
    sorted_rows,
    with_conflicting_columns,
)
from trendrank.llm.license_templates import PASSAGES, ALL_RIGHTS_RESERVED
from trendrank.llm.licenses import UNRECOGNISED, scan_licenses

FILES_SCHEMA = "file_id bigint, repo string, path string, text string"


def scan(spark, files, **options):
    rows = [(file_id, *file) for file_id, file in enumerate(files)]
    files_df = with_conflicting_columns(create_df(spark, rows, FILES_SCHEMA))
    return sorted(scan_licenses(files_df, **options).collect())


def test_headers_are_recognised_anywhere_in_a_text(spark):
    header = "\n".join(f"# {line}" for line in PASSAGES["Apache-2.0"].splitlines())
    cases = {
        f"# Copyright 2021 Example Ltd\n{header}\nimport os": "Apache-2.0",
        "// SPDX-License-Identifier: BSD-3-Clause\nint x;": "BSD-3-Clause",
        PASSAGES["BSD-2-Clause"]: "BSD-2-Clause",
        PASSAGES["GPL-2.0"]: "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        f"{make_text(30_000, 1)}\nLICENSED UNDER CC BY-NC 4.0!": "CC-BY-NC-4.0",
        "Copyright (c) 2020 Some Long Name Inc. All rights reserved.": ALL_RIGHTS_RESERVED,
        "Copyright 2020 A. All rights reserved.\nReleased under the MIT License.": "MIT",
        "The driving licence came by post.": None,
        "": None,
    }
    rows = scan(spark, [("r", "a.txt", text) for text in cases])
    assert [row.license for row in rows] == list(cases.values())


def test_long_license_files_are_recognised_by_title_for_known_versions_only(spark):
    cases = {
        "\n   GNU GENERAL PUBLIC LICENSE\r\n    Version 3, 29 June 2007": "GPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "GPL-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "LGPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": "LGPL-2.1",
        "Mozilla Public License Version 2.0\n==========": "MPL-2.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
        "Attribution-NonCommercial 4.0 International\n\n=====": "CC-BY-NC-4.0",
        "Attribution-NonCommercial-ShareAlike 4.0 International\n\n=====": UNRECOGNISED,
        "GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989": UNRECOGNISED,
        "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "LGPL-2.0",
        "MOZILLA PUBLIC LICENSE\nVersion 1.1": UNRECOGNISED,
    }
    rows = scan(
        spark, [("r", "COPYING", f"{title}\n\n{make_text(3000, 1)}") for title in cases]
    )
    assert [row.license for row in rows] == list(cases.values())


def test_files_inherit_from_the_nearest_licensed_directory(spark):
    cases = [
        (
            ("r", "LICENSE", "Copyright 2019 Ann\n" + PASSAGES["MIT"]),
            "MIT",
            "license_file",
            None,
        ),
        (("r", "a/b/c/x.py", "x"), "MIT", "directory", ""),
        (
            ("r", "lib/COPYING.txt", PASSAGES["GPL-3.0"]),
            "GPL-3.0",
            "license_file",
            None,
        ),
        (("r", "./lib//deep/x.py", None), "GPL-3.0", "directory", "lib"),
        (("r", "library/license.py", "x"), "MIT", "directory", ""),
        (("r", "lib/y.py", "SPDX-License-Identifier: ISC"), "ISC", "header", None),
        (("r", "own/LICENSE", "Ask us first."), UNRECOGNISED, "license_file", None),
        (("r", "own/x.py", "x"), UNRECOGNISED, "directory", "own"),
        (("r", "two/LICENSE-MIT", PASSAGES["MIT"]), "MIT", "license_file", None),
        (("r", "two/LICENSE-ISC", PASSAGES["ISC"]), "ISC", "license_file", None),
        (("r", "two/x.py", "x"), "ISC AND MIT", "directory", "two"),
        (("other", "lib/x.py", "x"), None, None, None),
        ((None, "LICENSE", PASSAGES["MIT"]), "MIT", "license_file", None),
        ((None, "x.py", "x"), None, None, None),
        (("r", None, "x"), None, None, None),
        (("r", "", "x"), "MIT", "directory", ""),
    ]
    rows = scan(spark, [case[0] for case in cases])
    assert [(row.license, row.origin, row.inherited_from) for row in rows] == [
        c[1:] for c in cases
    ]


def test_cosine_similarities_match_dense_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 20))) for _ in range(66)
    ]
    templates = [(f"L{i // 2}", text) for i, text in enumerate(texts[:6])]
    templates.append(("Twin", texts[0]))

    def count_terms(text):
        doc_words = text.split()
        return Counter(doc_words + list(zip(doc_words, doc_words[1:])))

    def compute_tfidf(text):
        weights = {}
        for term, count in count_terms(text).items():
            licenses_with_term = {
                name for name, template in templates if term in count_terms(template)
            }
            weights[term] = (1 + math.log(count)) * (
                1 + math.log(4 / (len(licenses_with_term) or 4))
            )
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text):
        cosines = [
            (
                -round(
                    sum(
                        w * compute_tfidf(template).get(t, 0)
                        for t, w in compute_tfidf(text).items()
                    ),
                    6,
                ),
                name,
            )
            for name, template in templates
        ]
        neg_cosine, name = min(cosines)
        return (
            (name, pytest.approx(-neg_cosine)) if -neg_cosine >= 0.3 else (None, None)
        )

    templates_df = create_df(spark, templates, "license string, text string")
    rows = scan(
        spark,
        [("r", "LICENSE", text) for text in texts],
        templates=templates_df,
        min_cosine=0.3,
    )
    assert [(row.cosine and row.license, row.cosine) for row in rows] == list(
        map(find_best_match, texts)
    )


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    files = [(None, "r", "LICENSE", PASSAGES["MIT"])] * 2 + [(1, "r", "x", "x")] * 2
    rows = (
        scan_licenses(create_df(spark, files, FILES_SCHEMA))
        .select("file_id", "license")
        .collect()
    )
    assert sorted_rows(rows) == [(1, "MIT")] * 2 + [(None, "MIT")] * 2
    assert scan_licenses(create_df(spark, [], FILES_SCHEMA)).collect() == []
