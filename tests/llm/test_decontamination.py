"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

from random import Random

import pytest

from shelfrank.llm import decontamination, queries
from shelfrank.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from shelfrank.sources.tables import read_table, create_local_dataframe
from tests.llm.support import documents, random_text, with_clashing_columns
from tests.support import rows

QUESTION_TEMPLATE = "{} walks {} to meet {} at the lake. Then {} rests while {} walks {} more. How far has {} gone by then?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", "3 miles", "Bob", "Alice", "Bob", "4 miles", "Bob"
)
SUBSTITUTED_ITEM = QUESTION_TEMPLATE.format(
    "Mary Jane", "12.5km", "Émile", "Mary Jane", "Émile", "twenty five km", "Émile"
)
INCONSISTENT_ITEM = QUESTION_TEMPLATE.format(
    "Ann", "3 km", "Cy", "Dee", "Eve", "4 hours", "Flo"
)
SHORT_ITEM = "name the longest river on mars"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_ITEM),
    (3, "is it so"),
    (4, None),
    (None, ""),
    (5, "1, 2, 3, 4, 5, 6, 7, 8, 9"),
]
FILLER = random_text(Random(0), 200_000)

# (document text, expected item_id, expected reparameterised flag)
CASES = [
    (f"Intro. {BENCHMARK_ITEM} Outro.", 1, False),
    (BENCHMARK_ITEM.upper().replace(" ", "\n"), 1, False),
    (f"{FILLER} {SUBSTITUTED_ITEM}", 1, True),
    (f"{SUBSTITUTED_ITEM} or else {INCONSISTENT_ITEM}", 1, True),
    (" ".join(BENCHMARK_ITEM.split()[:14]), 1, False),
    (f"Quiz: {SHORT_ITEM.title()}!", 2, False),
    (INCONSISTENT_ITEM, None, False),
    (" ".join(BENCHMARK_ITEM.split()[:9]), None, False),
    ("is it so that the longest river on mars is dry", None, False),
    ("9, 8, 7, 6, 5, 4, 3, 2, 1", None, False),
    (FILLER, None, False),
    ("", None, False),
    (None, None, False),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    items = with_clashing_columns(
        create_local_dataframe(spark, BENCHMARK_ITEMS, "number long, text string")
    )
    return items.drop("item_id").withColumnRenamed("number", "item_id")


@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_detects_verbatim_and_consistently_reparameterised_items(
    spark, benchmark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    docs = with_clashing_columns(documents(spark, [text for text, _, _ in CASES]))
    report = contamination_report(docs, find_leaks(docs, benchmark))
    expected = [
        (n, item_id is not None, item_id, reparameterised)
        for n, (_, item_id, reparameterised) in enumerate(CASES)
    ]
    assert (
        rows(report, "doc_id", "contaminated", "item_id", "reparameterised") == expected
    )
    assert rows(report.filter("doc_id < 4"), "coverage") == [(1.0,)] * 4


def test_boilerplate_counts_towards_overlap_but_generates_no_candidates_alone(
    spark, monkeypatch
):
    boilerplate = "which of the following statements is true about the"
    passage = random_text(Random(-1000), 15)
    questions = [
        f"{boilerplate} q{'x' * n}z {random_text(Random(n), 12)}" for n in range(40)
    ]
    passage_questions = [
        f"{passage} q{'y' * n}z {random_text(Random(n), 3)}" for n in range(10)
    ]
    items = create_local_dataframe(
        spark, enumerate(questions + passage_questions), "item_id long, text string"
    )
    docs = documents(
        spark,
        [
            questions[7],
            " ".join(questions[9].split()[:13]),
            passage,
            *[f"{boilerplate} sea"] * 300,
        ],
    )
    candidate_pairs = set()
    original_hits = decontamination._hits

    def spy_hits(*args):
        candidate_pairs.update(rows(original_hits(*args), "doc_id", "item_id"))
        return original_hits(*args)

    monkeypatch.setattr(decontamination, "_hits", spy_hits)
    leaks = rows(find_leaks(docs, items))
    assert [leak[:3] for leak in leaks] == [
        (0, 7, 22),
        (1, 9, 13),
        *((2, n, 15) for n in range(40, 50)),
    ]
    assert len(candidate_pairs) == len(leaks)

    monkeypatch.setattr(decontamination, "COMMON_USES", 1000)
    assert rows(find_leaks(docs, items)) == leaks
    assert len(candidate_pairs) > 300 * 40


def test_detects_reparameterised_questions_with_many_quantities(spark):
    train_template = "A train travels {} miles in {} hours. How many miles does it travel in {} hours?"
    race_template = (
        "{} runs {} miles in {} minutes, {} {} miles in {} minutes. Who wins?"
    )
    mean_prompt = "find the mean of these"
    sum_prompt = "add up all the figures in this list"
    mean_values, new_values, sum_values = (
        ", ".join(map(str, range(start, start + 20))) for start in (0, 50, 100)
    )
    questions = [
        train_template.format(60, 2, 5),
        race_template.format("Alice", 3, 20, "Bob", 5, 40),
        f"{mean_prompt} {mean_values}",
    ]
    items = create_local_dataframe(
        spark,
        enumerate([*questions, f"{sum_prompt} {sum_values}"]),
        "item_id long, text string",
    )
    contaminated = [
        train_template.format(90, 3, 7),
        race_template.format("Cy", 4, 25, "Dee", 6, 50),
        f"{mean_prompt} {new_values}",
        *questions,
    ]
    clean = [
        "A train travels 90 miles in 3 hours.",
        new_values,
        f"{sum_prompt} {random_text(Random(1), 30)} {new_values}",
    ]
    full_matches = [(0, 17, 1.0), (1, 15, 1.0), (2, 25, 1.0)]
    expected = [(n, *full_matches[n % 3], n < 3) for n in range(6)]
    assert rows(find_leaks(documents(spark, contaminated + clean), items)) == expected


@pytest.mark.parametrize("common_uses", [8, 1000])
def test_quantities_match_after_boilerplate_but_not_alone(
    spark, monkeypatch, common_uses
):
    monkeypatch.setattr(decontamination, "COMMON_USES", common_uses)
    boilerplate = "which of the following statements is true about the"
    template = "{} kg, {} kg or {} kg, {} kg or {} kg, {} kg or {} kg, {} kg"
    original = template.format(*range(8))
    substituted = template.format(*range(10, 18))
    questions = [
        f"{boilerplate} {original}",
        *(f"{boilerplate} {random_text(Random(n), 12)}" for n in range(12)),
    ]
    items = create_local_dataframe(
        spark, enumerate(questions), "item_id long, text string"
    )
    docs = documents(
        spark, [f"{boilerplate} weights {substituted}", questions[0], substituted]
    )
    assert rows(find_leaks(docs, items)) == [
        (0, 0, 28, 1.0, True),
        (1, 0, 28, 1.0, False),
    ]


def test_detects_consistent_match_next_to_conflicting_numbers(spark):
    items = create_local_dataframe(
        spark,
        [(1, f"{BENCHMARK_ITEM} 5, 6, 7, 8, " + "1, " * 20)],
        "item_id long, text string",
    )
    docs = documents(
        spark, [f"{SUBSTITUTED_ITEM} " + ", ".join(map(str, range(30, 54)))]
    )
    assert rows(find_leaks(docs, items), "doc_id", "item_id", "reparameterised") == [
        (0, 1, True)
    ]


def test_handles_empty_input_and_duplicate_or_null_ids(spark, benchmark):
    docs = with_clashing_columns(
        documents(
            spark,
            [
                (1, BENCHMARK_ITEM),
                (1, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (2, None),
                (2, None),
            ],
        )
    )
    assert rows(find_leaks(docs, benchmark), "doc_id", "item_id") == [(1, 1)]
    assert rows(drop_contaminated(docs, find_leaks(docs, benchmark))) == rows(
        docs.filter("doc_id = 2").limit(1)
    )
    assert (
        rows(find_leaks(docs.limit(0), benchmark))
        == rows(find_leaks(docs, benchmark.limit(0)))
        == []
    )


def test_benchmark_contamination_flags_documents_containing_an_item(spark, data_dir):
    items = [
        text.upper()
        for (text,) in rows(read_table(spark, data_dir, "benchmark"), "text")
    ]
    texts = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, any(item in text.upper() for item in items)) for doc_id, text in texts
    ]
    assert (
        rows(queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
    assert any(contaminated for _, contaminated in expected)
