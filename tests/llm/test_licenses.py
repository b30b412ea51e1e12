"""All files and copyright holders in this module are synthetic test data."""

import math
import pathlib
import random
import re
import textwrap
from collections import Counter

import pytest

from clicktrail.llm import licenses
from clicktrail.llm.license_templates import (
    NO_ASSERTION,
    NOTICES,
    RIGHTS_RESERVED,
    common_templates,
)
from clicktrail.llm.licenses import scan_licenses
from clicktrail.sources.tables import literal_table, read_table
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import rows

COPYRIGHT_LINE = "Copyright 2020 Nobody Inc. All rights reserved."

# Debian's directory of full license texts, and a mapping from file name to SPDX identifier.
SYSTEM_LICENSES = pathlib.Path("/usr/share/common-licenses")
FULL_TEXTS = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
}


def files_table(spark, files):
    return literal_table(spark, files, "doc_id long, path string, text string")


def source_with_license_header(notice):
    return (
        "".join(f"// {line}\n" for line in [COPYRIGHT_LINE, "", *textwrap.wrap(notice)])
        + "\nint main() {}\n"
    )


def test_detects_declared_and_inherited_licenses(spark):
    cases = [
        (
            "app/LICENSE",
            f"{COPYRIGHT_LINE}\n\n{textwrap.fill(NOTICES['MIT'])}",
            "MIT",
            "license_file",
        ),
        ("app/src/main.c", "int x;", "MIT", "inherited"),
        ("app/src/empty.c", "", "MIT", "inherited"),
        ("./app//src/null.c", None, "MIT", "inherited"),
        (
            "app/src/gpl2.c",
            source_with_license_header(NOTICES["GPL-2.0"]),
            "GPL-2.0",
            "header",
        ),
        (
            "app/src/gpl3.c",
            source_with_license_header(NOTICES["GPL-3.0"]),
            "GPL-3.0",
            "header",
        ),
        (
            "app/src/apache.c",
            source_with_license_header(NOTICES["Apache-2.0"]),
            "Apache-2.0",
            "header",
        ),
        (
            "app/src/license.py",
            "# SPDX-License-Identifier: MPL-2.0\nx = 1",
            "MPL-2.0",
            "header",
        ),
        (
            "app/vendor/COPYING.txt",
            NOTICES["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
        ),
        ("app/vendor/a/b/deep.c", "int y;", "BSD-3-Clause", "inherited"),
        (
            "app/vendor/a/LICENSE",
            "Ask us about the license of our pet dragon.",
            "BSD-3-Clause",
            "inherited",
        ),
        ("app/vendor2/other.c", "int z;", "MIT", "inherited"),
        (
            "application/story.txt",
            f"{random_text(50_000, 0)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
        ),
        (
            "application/trip.txt",
            "She had permission to drive, and a licence for the truck.",
            None,
            None,
        ),
        ("both/LICENSE-MIT", "Released under the MIT License.", "MIT", "license_file"),
        ("both/LICENSE-ISC", "Released under the ISC License.", "ISC", "license_file"),
        ("both/tie.c", "int t;", "MIT", "inherited"),
        (None, "All rights reserved.", "LicenseRef-Proprietary", "header"),
        (None, None, None, None),
    ]
    files = [(doc_id, path, text) for doc_id, (path, text, *_) in enumerate(cases)]
    files_df = files_table(spark, [*files, files[4], (None, "app/no_id.c", "int n;")])
    result = scan_licenses(
        with_clashing_columns(files_df, "license", "directory", "term"),
        common_templates(spark),
    )

    expected = [(doc_id, *case[2:]) for doc_id, case in enumerate(cases)]
    expected = [(None, "MIT", "inherited"), *sorted([*expected, expected[4]])]
    assert rows(result, "doc_id", "license", "origin") == expected
    assert rows(result.filter("doc_id = 9"), "license_path") == [
        ("app/vendor/COPYING.txt",)
    ]


def test_score_is_tf_idf_cosine_similarity(spark):
    templates = {
        "A": "license to run run and copy",
        "B": "license to read",
        "C": "no license at all",
    }
    text = "a license to copy copy and run"

    def compute_tf_idf(passage):
        doc_freqs = {
            word: sum(word in template.split() for template in templates.values())
            for word in re.findall(r"\w+", passage)
        }
        term_freqs = Counter(passage.split())
        return {
            word: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freqs[word])))
            for word, n in term_freqs.items()
        }

    text_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates["A"])
    dot = sum(text_vector[word] * template_vector.get(word, 0) for word in text_vector)
    cosine = (
        dot / math.hypot(*text_vector.values()) / math.hypot(*template_vector.values())
    )
    template_rows = [*templates.items(), ("D", None), ("A", templates["A"])]
    templates_df = literal_table(spark, template_rows, "license string, text string")
    result = scan_licenses(
        files_table(spark, [(1, "LICENSE", text), (2, "a/b", "")]),
        templates_df,
        min_similarity=0.5,
    )
    assert rows(result, "license", "similarity") == [("A", pytest.approx(cosine))] * 2


def test_bare_license_name_is_detected_and_inherited(spark):
    files = [
        ("LICENSE", NOTICES["MIT"]),
        ("a/COPYING", "CC BY-NC 4.0"),
        ("a/b.c", ""),
        ("c.c", "# CC BY-NC 4.0\nf()"),
    ]
    files_df = files_table(
        spark, [(doc_id, *file) for doc_id, file in enumerate(files)]
    )
    assert rows(
        scan_licenses(files_df, common_templates(spark)), "doc_id", "license", "origin"
    ) == [
        (0, "MIT", "license_file"),
        (1, "CC-BY-NC-4.0", "license_file"),
        (2, "CC-BY-NC-4.0", "inherited"),
        (3, "CC-BY-NC-4.0", "header"),
    ]


def brute_force_licenses(files, templates, min_similarity):
    """Yield (doc_id, license, origin) for each file, scoring every passage without pruning."""

    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+(?:\.\d+)*", text.lower()))

    doc_freqs = Counter(term for _, text in templates for term in count_terms(text))

    def compute_tf_idf(text):
        idfs = {
            term: 1 + math.log((1 + len(templates)) / (1 + doc_freqs[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * idfs[term]
            for term, n in count_terms(text).items()
        }
        return weights, math.hypot(*weights.values())

    template_vectors = [(name, *compute_tf_idf(text)) for name, text in templates]
    declared_licenses = {}
    for _, path, text in files:
        is_license_file = path.endswith("/LICENSE")
        matches = []
        for passage in {
            *[text] * is_license_file,
            *re.split(r"\n[ \t\r]*\n", text),
            *re.split(r"\n|[.!?] ", text),
        }:
            (passage_weights, passage_norm), scores = compute_tf_idf(passage), [
                (0, None, 0)
            ]
            for name, template_weights, template_norm in template_vectors:
                if len(shared_terms := passage_weights.keys() & template_weights) > (
                    0 if is_license_file else 1
                ):
                    dot = sum(
                        passage_weights[term] * template_weights[term]
                        for term in shared_terms
                    )
                    scores.append(
                        (
                            round(dot / passage_norm / template_norm, 9),
                            name,
                            round(template_norm, 9),
                        )
                    )
            similarity, name, template_norm = max(scores)
            is_inconclusive = name == NO_ASSERTION or (
                name == RIGHTS_RESERVED and is_license_file and len(text) > 500
            )
            if similarity >= min_similarity and not is_inconclusive:
                matches.append((similarity * template_norm, name))
        if matches:
            declared_licenses[path] = max(matches)[1], (
                "license_file" if is_license_file else "header"
            )
    for doc_id, path, _ in files:
        ancestor_licenses = (
            declared_licenses.get(f"{parent}/LICENSE")
            for parent in pathlib.PurePosixPath(path).parents
        )
        yield doc_id, *declared_licenses.get(
            path,
            next(
                ((match[0], "inherited") for match in ancestor_licenses if match),
                (None, None),
            ),
        )


@pytest.mark.parametrize("min_similarity", [0.4, 0.7])
def test_pruned_scan_matches_brute_force(spark, min_similarity):
    """Scan a random directory tree of files that mix sampled template words with repeated and unrelated words."""
    rng, templates, files = random.Random(0), rows(common_templates(spark)), {}
    for i, words in enumerate([text.split() for _, text in templates] * 5):
        sampled_words = (
            rng.sample(words, rng.randint(1, len(words))) + words[:1] * (i % 4 == 0) * 3
        )
        text = " ".join([*sampled_words, random_text(i % 3, i)]) + rng.choice(
            ["", f"\n\n{random_text(90, i)}"]
        )
        directory = "/".join(["top", *rng.choices("abcdefghijkl", k=rng.randint(1, 4))])
        files[f"{directory}/{'LICENSE' if i % 9 == 0 else i}"] = text
    files = [(doc_id, *file) for doc_id, file in enumerate(files.items())]
    result = scan_licenses(
        files_table(spark, files), common_templates(spark), min_similarity
    )
    expected = list(brute_force_licenses(files, templates, min_similarity))
    assert {origin for *_, origin in expected} == {
        "header",
        "license_file",
        "inherited",
        None,
    }
    assert rows(result, "doc_id", "license", "origin") == expected


def test_filters_non_license_text_before_materializing(spark, data_dir, monkeypatch):
    captured = []
    original_passages = licenses._passages
    monkeypatch.setattr(
        licenses,
        "_passages",
        lambda *args: captured.append(original_passages(*args)) or captured[0],
    )
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").selectExpr(
        "*", "'a.txt' AS path"
    )
    scan_licenses(docs, common_templates(spark))
    [(stored_chars,)], [(scanned_chars,)] = (
        rows(df.selectExpr("sum(length(text))")) for df in (captured[0], docs)
    )
    assert stored_chars < 0.005 * scanned_chars


def test_ignores_single_term_in_prose_and_rights_reserved_in_long_license(spark):
    files = [
        ("a/story.txt", "Er kam. MIT! Mit. mit mit"),
        ("b/LICENSE", "MIT"),
        ("c/LICENSE", COPYRIGHT_LINE),
        (
            "d/LICENSE",
            f"{COPYRIGHT_LINE}\n\nYou may feed our dragon on these terms: {random_text(200, 0)}",
        ),
    ]
    result = scan_licenses(
        files_table(spark, [(0, *file) for file in files]), common_templates(spark)
    )
    assert [name for _, name in rows(result, "path", "license")] == [
        None,
        "MIT",
        RIGHTS_RESERVED,
        None,
    ]


def test_identifies_full_license_texts(spark):
    texts = [
        (name, path.read_text())
        for filename, name in FULL_TEXTS.items()
        if (path := SYSTEM_LICENSES / filename).exists()
    ]
    if not texts:
        pytest.skip(f"this machine has no {SYSTEM_LICENSES}")
    files_df = files_table(
        spark,
        [
            (doc_id, f"{name}/LICENSE", text)
            for doc_id, (name, text) in enumerate(texts)
        ],
    )
    assert rows(
        scan_licenses(files_df, common_templates(spark)), "doc_id", "license"
    ) == list(enumerate(dict(texts)))


def test_empty_tables(spark):
    empty_templates = literal_table(spark, [], "license string, text string")
    assert scan_licenses(files_table(spark, []), empty_templates).count() == 0
    assert rows(
        scan_licenses(
            files_table(spark, [(1, "LICENSE", COPYRIGHT_LINE)]), empty_templates
        ),
        "license",
    ) == [(None,)]
