import random

import pytest

from doorpulse.llm import queries
from doorpulse.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from doorpulse.llm.templates import to_template_symbols
from doorpulse.llm.text import Words
from tests.comparing import index_by_key, collect_rows
from tests.llm import made_up
from tests.made_up import table

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{a} walks {x} {u} to the lake and {b} rides {y} {u} to the same lake. How much farther does {c} go than {d}"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    a="Mary", b="Tom", c="Tom", d="Mary", x=3, y=8, u="km"
)
SHORT_BENCHMARK_ITEM = "name the deepest ocean trench"


def benchmark(spark, *items):
    return table(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


def template(text):
    return to_template_symbols(Words([text])).symbols.tolist()


def test_numbers_names_and_units_become_typed_placeholders():
    assert template("Mary walks 3.5 km for $1,200") == template(
        "Tom Lee walks twenty-one miles for €7"
    )
    assert (
        len(
            {
                tuple(template(text))
                for text in (
                    "walks 3",
                    "walks Mary",
                    "walks km",
                    "walks miles",
                    "walks The",
                )
            }
        )
        == 5
    )
    assert template("How far") == template("how far") != template("Why far")


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 1024, "block_rows": 2}])
def test_detects_copies_and_template_variants_without_false_positives(
    spark, limit, limits
):
    limit(**limits)
    rng = random.Random(0)
    variant = QUESTION_TEMPLATE.format(
        a="Ana Ruiz", b="Kim", c="Kim", d="Ana Ruiz", x="12.5", y="forty", u="miles"
    )
    passages = {
        "copy": BENCHMARK_ITEM,
        "other case": BENCHMARK_ITEM.upper().replace(" ", "\n "),
        "new parameters": variant,
        "edited": variant.replace("the same lake", "the very same lake"),
        "short": SHORT_BENCHMARK_ITEM,
        "inconsistent": QUESTION_TEMPLATE.format(
            a="Ana", b="Kim", c="Lee", d="Joe", x=1, y=2, u="miles"
        ),
        "other words": "Mary swims 3 km in the sea while Tom rows 8 km on a river. Who is faster, Tom or Mary",
        "a few words": "and went to the same lake. How much",
    }
    texts = [
        f"é {made_up.generate_prose(rng, 50)} {passage}? {made_up.generate_prose(rng, 50)}"
        for passage in passages.values()
    ]
    leaks = index_by_key(
        find_leaks(
            made_up.documents(spark, texts),
            benchmark(spark, (7, BENCHMARK_ITEM), (8, SHORT_BENCHMARK_ITEM)),
        ),
        "doc_id",
    )

    assert {
        doc_id: (leak["item_id"], leak["changed_slots"])
        for doc_id, leak in leaks.items()
    } == {
        0: (7, 0),
        1: (7, 0),
        2: (7, 8),
        3: (7, 8),
        4: (8, 0),
    }
    for doc_id, leak in leaks.items():
        assert (
            texts[doc_id][leak["start"] : leak["end"]]
            == list(passages.values())[doc_id]
            and leak["coverage"] == 1
        )


def test_detects_template_variants_of_mostly_numeric_questions(spark):
    # Synthetic benchmark questions.
    race_template = "{} runs {} in {} minutes. {} runs {} in {} minutes. Who is faster"
    questions = [
        (
            race_template.format("Tom", "5 km", 20, "Mary", "8 km", 30),
            race_template.format("Ann", "3 miles", 25, "Joe", "6 miles", 40),
        ),
        (
            "Find the mean: 3 kg, 4 kg, 5 kg, 6 kg, 7 kg",
            "Find the mean: 9 g, 1.5 g, 2 g, 8 g, ten g",
        ),
        (
            "1, 2, 3, 5, 8, 13, 21, 34: what comes next",
            "2, 4, 6, 10, 16, 26, 42, 68: what comes next",
        ),
    ]
    hard_negatives = [
        "Ann swims 3 miles in 25 minutes. Joe rows 6 miles in 40 minutes. Who is faster",
        "3 kg, " * 5000,
    ]
    rng = random.Random(0)
    passages = [variant for _, variant in questions] + hard_negatives
    texts = [
        f"{made_up.generate_prose(rng, 50)} {passage}? {made_up.generate_prose(rng, 50)}"
        for passage in passages
    ]
    benchmark_df = benchmark(spark, *enumerate(item for item, _ in questions))
    leaks = index_by_key(
        find_leaks(made_up.documents(spark, texts), benchmark_df), "doc_id"
    )

    assert {doc_id: leak["item_id"] for doc_id, leak in leaks.items()} == {
        0: 0,
        1: 1,
        2: 2,
    }
    for doc_id, leak in leaks.items():
        assert (
            texts[doc_id][leak["start"] : leak["end"]] == passages[doc_id]
            and leak["coverage"] == 1
        )


def test_substitutions_are_independent_per_occurrence(spark):
    names = [("Ana", "Kim"), ("Lee", "Joe"), ("Pat", "Sam")]
    text = "? ".join(
        QUESTION_TEMPLATE.format(a=a, b=b, c=b, d=a, x=1, y=2, u="miles")
        for a, b in names
    )
    assert (
        find_leaks(
            made_up.documents(spark, [text]), benchmark(spark, (7, BENCHMARK_ITEM))
        ).count()
        == 3
    )


def test_detects_items_adjacent_to_capitalised_words(spark):
    variant = QUESTION_TEMPLATE.format(
        a="Ana", b="Kim", c="Kim", d="Ana", x=3, y=8, u="km"
    )
    docs = made_up.documents(
        spark, [f"Exercise {BENCHMARK_ITEM} Answer", f"Exercise {variant} Answer"]
    )
    assert index_by_key(
        find_leaks(docs, benchmark(spark, (7, BENCHMARK_ITEM))),
        "doc_id",
        "changed_slots",
    ).keys() == {(0, 0), (1, 4)}


def test_handles_edge_case_rows(spark):
    long_text = f"{made_up.generate_prose(random.Random(1), 200_000)} {BENCHMARK_ITEM}"
    texts = [
        None,
        "",
        BENCHMARK_ITEM,
        BENCHMARK_ITEM,
        "yes or no",
        BENCHMARK_ITEM,
        "clean",
        long_text,
    ]
    ids = [0, 1, 2, 2, 2, None, None, 3]
    docs = made_up.documents(spark, texts, ids)
    benchmark_df = benchmark(
        spark,
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (6, BENCHMARK_ITEM),
        (1, None),
        (2, ""),
        (3, "yes or no"),
        (None, BENCHMARK_ITEM),
    )

    report = collect_rows(build_contamination_report(docs, benchmark_df))
    contaminated_rows = [row for row in report if row["contaminated"]]
    assert len(report) == 8 and sorted(
        str(row["doc_id"]) for row in contaminated_rows
    ) == ["2", "2", "3", "None"]
    assert {(row["n_items"], row["item_id"]) for row in contaminated_rows} == {(2, 6)}

    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and index_by_key(
        clean_df, "text"
    ).keys() == {None, "", "yes or no", "clean"}
    assert (
        drop_contaminated(docs, benchmark_df.limit(0)).count() == 8
        and build_contamination_report(docs.limit(0), benchmark_df).isEmpty()
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, tables):
    normalise_sql = r"regexp_replace(lower({}.text), '[^\p{{L}}]+', ' ', 'g')"
    join_condition = (
        f"contains({normalise_sql.format('d')}, trim({normalise_sql.format('b')}))"
    )
    sql = (
        f"SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON {join_condition}"
    )
    expected_ids = {row["doc_id"] for row in made_up.run_sql(tables, sql)}
    report = index_by_key(queries.benchmark_contamination(spark, tables), "doc_id")
    assert (
        len(report) == 1000
        and {doc_id for doc_id, row in report.items() if row["contaminated"]}
        == expected_ids
        != set()
    )
