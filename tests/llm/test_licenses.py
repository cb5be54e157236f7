"""Tests for license detection, using notices embedded in synthetic text."""

import random
import re
import textwrap

import pytest

from ratesieve.llm.license_templates import TEMPLATES, LicenseTemplate
from ratesieve.llm.licenses import find_licenses
from tests.llm import brute_force
from tests.llm.corpus import documents, listed, prose

MIT, BSD = (
    max((template.text for template in TEMPLATES if template.license == name), key=len)
    for name in ("MIT", "BSD-3-Clause")
)


def test_each_template_yields_one_notice_at_expected_span(spark):
    rng = random.Random(10)
    notice_texts = [
        "\n# ".join(textwrap.wrap(template.text.rstrip("."), 40))
        for template in TEMPLATES
    ]
    texts = [
        f"{prose(rng, 9)} 😀\n{notice}.\n{prose(rng, 9)}" for notice in notice_texts
    ]
    actual = (
        find_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    for template, notice_text, row in zip(TEMPLATES, notice_texts, actual, strict=True):
        (notice,) = row.notices
        assert (row.licenses, row.usage) == ([template.license], template.usage)
        assert row.text[notice.start : notice.end] == notice_text
        assert (notice.similarity, notice.differences) == (1, [])


def test_reports_word_level_differences_from_template(spark):
    modified = MIT.replace("and/or sell copies", "copies").replace(
        "any person", "any student"
    )
    (row,) = find_licenses(documents(spark, [(1, modified)])).collect()
    assert row.licenses == ["MIT"]
    assert row.notices[0].differences == [("person", "student"), ("and or sell", "")]


def test_ignores_near_misses_and_negations(spark):
    cases = {
        "Released under the MIT License.": ["MIT"],
        "This work is LICENSED under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Licensed under CC BY-NC 4.0. Licensed under the MIT License.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "It is not.\nAll rights reserved.": ["All-Rights-Reserved"],
        "Licensed under the GNU General Public License, version 7.": [],
        "This is not licensed under the MIT License.": [],
        "It isn't licensed under the MIT License.": [],
        "It is never released under the MIT License.": [],
        "Students at MIT license their rights to all who reserved a seat.": [],
        "Some rights reserved.": [],
        MIT.replace("to deal in", "not to deal in"): [],
    }
    licenses_df = find_licenses(documents(spark, enumerate(cases)))
    assert dict(listed(licenses_df, "text", "licenses")) == cases


def test_reports_each_notice_once_with_most_restrictive_usage(spark):
    text = f"All rights reserved. Licensed under the MIT License.\n{MIT}\n" * 120
    (row,) = find_licenses(documents(spark, [(1, text)])).collect()
    assert [notice.license for notice in row.notices] == [
        "All-Rights-Reserved",
        "MIT",
        "MIT",
    ] * 120
    assert row.usage == "reserved"


def test_rejects_template_without_matching_cue(spark):
    templates = [
        LicenseTemplate("House", "reserved", "staff only", "For the eyes of staff only")
    ]
    docs_df = documents(spark, [(1, "Note: for the eyes of STAFF only!")])
    assert listed(find_licenses(docs_df, templates, cues=["staff"]), "usage") == [
        ("reserved",)
    ]
    with pytest.raises(ValueError, match="House"):
        find_licenses(docs_df, templates)


def test_detects_license_from_spdx_identifier(spark):
    names = [
        "MIT",
        "GPL-3.0",
        "LGPL-3.0",
        "CC-BY-4.0",
        "CC-BY-NC-SA-4.0",
        "BSD-3-Clause",
    ]
    texts = [
        f"// SPDX-License-Identifier: {name}\nint main();"
        for name in [*names, "Other-1.0"]
    ]
    actual = listed(
        find_licenses(documents(spark, enumerate(texts))), "doc_id", "licenses"
    )
    assert actual == list(enumerate([*([name] for name in names), []]))


def test_classifies_usage_from_notice_text(spark):
    tag = "SPDX-License-Identifier:"
    reserved = "Copyright (c) 2020 Ka.\nAll rights reserved.\n\n"
    cases = {
        MIT.replace(
            "without restriction", "for non-commercial purposes only"
        ): "noncommercial MIT",
        MIT.replace("any person", "any student"): "unclear MIT",
        MIT.replace(", and/or sell", ""): "unclear MIT",
        f"{MIT} The Software may not be modified.": "no_derivatives MIT",
        "For academic use only: released under the MIT License.": "noncommercial MIT",
        "Not for sale. Released under the terms of the MIT License.": "permissive MIT",
        f"{tag} MIT AND GPL-3.0-only": "copyleft GPL-3.0 MIT",
        f"{tag} (GPL-2.0-or-later OR MIT) AND ISC": "copyleft GPL-2.0 ISC MIT",
        f"{tag} MIT OR Apache-2.0 WITH LLVM-exception": "permissive Apache-2.0 MIT",
        f"{tag} MIT AND LicenseRef-House": "unclear MIT",
        "Licensed under CC BY-NC 3.0.": "noncommercial CC-BY-NC-3.0",
        "Photo shared under CC BY-ND.": "no_derivatives CC-BY-ND",
        "Licenced under a Creative Commons Attribution Non-Commercial Share Alike 2.5 Licence.": (
            "noncommercial CC-BY-NC-SA-2.5"
        ),
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0;": (
            "copyleft CC-BY-SA-4.0"
        ),
        "Licensed under the GPLv3.": "copyleft GPL-3.0",
        "It is distributed under the terms of the GPL v2.": "copyleft GPL-2.0",
        "Released under the GNU LGPL v2.1.": "copyleft LGPL-2.1",
        "GNU Free Documentation License\nVersion 1.3, 3 November 2008": "copyleft GFDL-1.3",
        reserved + BSD: "permissive All-Rights-Reserved BSD-3-Clause",
        BSD.replace("the copyright holder", "Ka Lo Ltd"): "permissive BSD-3-Clause",
        f"{reserved}{prose(random.Random(1))}\n{BSD}": "reserved All-Rights-Reserved BSD-3-Clause",
    }
    actual = find_licenses(documents(spark, enumerate(cases))).collect()
    assert {
        row.text: " ".join([str(row.usage), *row.licenses]) for row in actual
    } == cases


@pytest.fixture(scope="module")
def reworded():
    """Embed each template in text, editing about 10% of its words but not its key phrase."""
    rng, texts = random.Random(11), []
    for template in TEMPLATES:
        words, key = template.text.split(), template.key.split()
        editable = [
            i for i, word in enumerate(words) if not any(part in word for part in key)
        ]
        for i in rng.sample(editable, min(len(editable), len(words) // 10 + 1)):
            words[i] = rng.choice(["kalo", "", f"{words[i]} kalo"])
        texts.append(f"{prose(rng, 1)}\n{' '.join(words)}.\n{prose(rng, 1)}")
    return texts


def test_cue_and_compression_prefilters_have_high_recall_against_exhaustive_alignment(
    spark, reworded
):
    docs_df = documents(spark, enumerate(reworded))
    prefiltered, exhaustive = (
        set(
            listed(
                find_licenses(docs_df, **settings).selectExpr(
                    "doc_id", "explode(licenses)"
                )
            )
        )
        for settings in ({}, {"cues": [""], "min_saving": -1e9})
    )
    assert len(exhaustive) >= 0.9 * len(reworded)
    assert len(prefiltered & exhaustive) >= 0.97 * len(exhaustive)


def test_detected_license_has_best_edit_distance_score(spark, reworded):
    references = [
        (template.license, re.findall(r"\w+", template.text.lower()))
        for template in TEMPLATES
    ]
    actual = find_licenses(documents(spark, enumerate(reworded[::3]))).collect()
    n_detected = 0
    for row in actual:
        words = re.findall(r"\w+", row.text.lower())
        scores = [
            (len(ref) - 2 * brute_force.min_edit_distance(ref, words), name)
            for name, ref in references
        ]
        best_licenses = {name for score, name in scores if score == max(scores)[0]}
        assert set(row.licenses) <= best_licenses
        n_detected += bool(row.licenses)
    assert n_detected >= 0.9 * len(actual)
