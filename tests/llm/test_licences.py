import random
import re
from collections import Counter
from itertools import combinations, pairwise

from tests.llm.corpora import create_corpus_df, edge_case_rows, random_text
from tests.support import physical_plan, read_table_rows
from tripleframe.llm import jobs
from tripleframe.llm.licence_templates import ALL_RIGHTS_RESERVED, default_templates
from tripleframe.llm.licences import normalise, scan_licences

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def scan(spark, texts, **options):
    rows = [(i, text, None) for i, text in enumerate(texts)]
    return scan_licences(create_corpus_df(spark, rows), **options).collect()


def test_detects_each_template_embedded_in_text(spark):
    licences, texts = zip(*default_templates())
    results = scan(
        spark, [f"{random_text(0, 30)} {text} {random_text(1, 30)}" for text in texts]
    )
    assert tuple(row.licence for row in results) == licences


def test_matches_edited_wording_and_ignores_near_misses(spark):
    bsd_text = next(
        text for licence, text in default_templates() if licence == "BSD-3-Clause"
    )
    cases = {
        bsd_text.replace("the copyright holder", "Made-Up Ltd").replace(
            "\n", "\n * "
        ): ["BSD-3-Clause"],
        "RELEASED\nunder the “MIT” licence": ["MIT"],
        "© All rights reserved. Licensed under CC BY 4.0": [
            "CC-BY-4.0",
            ALL_RIGHTS_RESERVED,
        ],
        "Released under the Made-Up License": [],
        "The terms of the license are in the file, and all rights are ours.": [],
    }
    actual = [
        [match.licence for match in row.licence_matches] for row in scan(spark, cases)
    ]
    assert actual == list(cases.values())


def test_detects_full_licence_texts_without_appendix(spark):
    full_texts = {
        licence: text for licence, text in default_templates() if len(text) > 5000
    }
    assert {
        "Apache-2.0",
        "GPL-1.0",
        "LGPL-2.0",
        "LGPL-3.0",
        "MPL-1.1",
        "CC0-1.0",
    } < full_texts.keys()
    appendix_pattern = "END OF TERMS AND CONDITIONS|EXHIBIT A -|Exhibit A -|ADDENDUM:"
    results = scan(
        spark, [re.split(appendix_pattern, text)[0] for text in full_texts.values()]
    )
    assert [match.licence for row in results for match in row.licence_matches] == list(
        full_texts
    )


def test_unknown_version_is_not_matched_to_known_version(spark):
    header = next(text for licence, text in default_templates() if licence == "GPL-2.0")
    # The versions that map to None are fictitious.
    cases = {
        "Licensed under CC BY-NC-SA 2.5": "CC-BY-NC-SA-2.5",
        "Licensed under CC BY-NC-SA 3.5": None,
        "Licensed under the Mozilla Public License 1.1": "MPL-1.1",
        "Licensed under the Mozilla Public License 2.1": None,
        "Licensed under the Apache License, Version 7.0": None,
        "Licensed under the GNU General Public License v3.0": "GPL-3.0",
        "Licensed under the GNU General Public License v4": "LicenseRef-GPL-Unknown-Version",
        header.replace("version 2", "version 2.5"): None,
    }
    assert [row.licence for row in scan(spark, cases)] == list(cases.values())


def test_breaks_ties_by_position_then_name(spark):
    templates = [("z", "a b c"), ("y", "b c d"), ("x", "b c d")]
    results = scan(spark, ["a b c d", "b c d"], templates=templates)
    assert [[match.licence for match in row.licence_matches] for row in results] == [
        ["z"],
        ["x"],
    ]


def test_pruning_has_no_false_negatives(spark):
    def dice_score(left, right):
        left = Counter(pairwise(left))
        right = Counter(pairwise(right))
        return 2 * (left & right).total() / (left.total() + right.total())

    rng = random.Random(0)
    templates = {f"t{n}": rng.choices("abcde", k=4 + n) for n in range(6)}
    texts = [rng.choices("abcde", k=25) for _ in range(300)]
    template_texts = [(name, " ".join(text)) for name, text in templates.items()]
    results = scan(spark, map(" ".join, texts), templates=template_texts, threshold=0.8)
    for text, row in zip(texts, results):
        spans = [text[i:j] for i, j in combinations(range(26), 2)]
        expected = any(
            dice_score(span, template) >= 0.8
            for template in templates.values()
            for span in spans
        )
        assert bool(row.licence) == expected
        for match in row.licence_matches:
            assert match.dice == dice_score(
                text[match.start : match.end], templates[match.licence]
            )


def test_long_template_with_inserted_words_matches_iff_score_meets_threshold(spark):
    def max_dice_score(words, template):
        template_counts = Counter(pairwise(template))
        bigrams = list(pairwise(words))
        max_score = 0
        for start in range(len(bigrams)):
            span_counts, overlap = Counter(), 0
            for length, bigram in enumerate(bigrams[start:], 1):
                span_counts[bigram] += 1
                overlap += span_counts[bigram] <= template_counts[bigram]
                max_score = max(max_score, 2 * overlap / (length + len(template) - 1))
        return max_score

    cases = []
    for licence, text in default_templates()[:5]:
        template = normalise(text.encode()).decode().split()
        middle = len(template) // 2
        for count in [*range(12, 46), 50, 60, 90]:
            inserted_words = [f"w{n * (count % 2)}" for n in range(count)]
            words = [*template[:middle], *inserted_words, *template[middle:]]
            cases.append((" ".join(words), licence, max_dice_score(words, template)))
    for (_, licence, dice), row in zip(
        cases, scan(spark, [text for text, *_ in cases])
    ):
        long_matches = [
            m
            for m in row.licence_matches
            if m.licence == licence and m.end - m.start > 20
        ]
        assert [match.dice for match in long_matches] == [dice] * (dice >= 0.85)


def test_partial_short_notice_does_not_split_long_match(spark):
    bsd_text = next(
        text for licence, text in default_templates() if licence == "BSD-3-Clause"
    )
    # The copyright holder's name is synthetic.
    filler = " ".join(f"w{n}" for n in range(15))
    (row,) = scan(
        spark,
        [bsd_text.replace("the copyright holder", f"{filler} All Rights {filler}")],
    )
    assert [match.licence for match in row.licence_matches] == ["BSD-3-Clause"]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *edge_case_rows(),
        (1, random_text(0, 100_000) + " All rights reserved", None),
    ]
    scanned_df = scan_licences(create_corpus_df(spark, rows))
    assert "Exchange" not in physical_plan(scanned_df)
    expected = [None] * len(edge_case_rows()) + [ALL_RIGHTS_RESERVED]
    assert [row.licence for row in scanned_df.collect()] == expected
    assert not scan(spark, [])


def test_job_detects_all_notices_without_false_positives(spark, data_dir):
    results = jobs.licence_scan(spark, data_dir).collect()
    assert {
        row.doc_id: {match.licence for match in row.licence_matches} for row in results
    } == {
        row["doc_id"]: {
            licence for notice, licence in NOTICES.items() if notice in row["text"]
        }
        for row in read_table_rows(data_dir, "documents")
    }
