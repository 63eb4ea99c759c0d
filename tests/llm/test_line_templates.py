"""Tests for line template mining and deduplication. All log lines and addresses are synthetic."""

from collections import defaultdict

import pytest

from tests.llm.samples import (
    documents,
    random_text,
    records,
    table,
    with_conflicting_columns,
    random_words,
)
from txnflow.llm import queries
from txnflow.llm.line_templates import (
    TemplateConfig,
    drop_recurring_lines,
    find_recurring_templates,
)


def make_page_lines(i: int) -> list[str]:
    notice = random_words(1000, 60)
    notice[10 + i] = "changed"
    return [
        f"Posted by {'ann' if i < 5 else random_words(i, 1)[0]} in the forum",
        f"Posted by {random_text(i, 4)}",
        f"{i}:00 sent\tto  user{i}@mail.test via http://mail.test/{random_words(i, 1)[0]}\r",
        "",
        f"{i} {i * 7} {i * 11}",
        " ".join(notice),
        "Only on a few pages" if i < 4 else random_text(100 + i, 9),
    ]


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_drops_recurring_lines_from_all_but_first_document(request, session):
    docs = documents(
        request.getfixturevalue(session),
        ["\n".join(make_page_lines(i)) for i in range(8)],
    )
    results = records(drop_recurring_lines(docs))
    assert [result["dropped_lines"] for result in results] == [[], *[[0, 2, 5]] * 7]
    for i, result in enumerate(results):
        remaining_lines = [
            line
            for n, line in enumerate(make_page_lines(i))
            if n not in result["dropped_lines"]
        ]
        assert result["text"] == "\n".join(remaining_lines)


def test_templates_replace_variable_fields_with_wildcards(spark):
    notice = random_words(1000, 60)
    notice[10:18] = ["<*>"] * 8
    templates_df = find_recurring_templates(
        documents(spark, ["\n".join(make_page_lines(i)) for i in range(8)])
    )
    expected = [
        "<*> sent to <*> via <*>",
        "Posted by <*> in the forum",
        " ".join(notice),
    ]
    assert records(templates_df, "template") == [
        {"template": template, "n_documents": 8, "first_doc_id": 0}
        for template in expected
    ]


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_finds_template_despite_more_frequent_lines(request, session):
    names = list(dict.fromkeys(random_words(0, 2000)))[:1000]
    texts = [f"Posted by {name} in the forum" for name in names]
    texts += ["Posted by staff in the morning", "Posted by admins of this forum"] * 2
    texts += [
        f"Posted by {random_text(i, 2).upper()} the forum" for i in range(1, 13)
    ] * 2
    templates_df = find_recurring_templates(
        documents(request.getfixturevalue(session), texts)
    )
    assert records(templates_df, "template") == [
        {
            "template": "Posted by <*> in the forum",
            "n_documents": 1000,
            "first_doc_id": 0,
        }
    ]


def make_templated_lines(count: int, length: int, n_fields: int) -> list[str]:
    field_positions = {
        2 + field * (length - 2) // n_fields for field in range(n_fields)
    }
    base_words = random_words(-1, length)
    return [
        " ".join(
            name.upper() if pos in field_positions else word
            for pos, word in enumerate(base_words)
        )
        for name in list(dict.fromkeys(random_words(0, 2 * count)))[:count]
    ]


@pytest.mark.parametrize(("length", "fields"), [(42, 8), (200, 60)])
def test_finds_template_with_evenly_spaced_fields_up_to_threshold(
    spark, length, fields
):
    templates_df = find_recurring_templates(
        documents(spark, make_templated_lines(1000, length, fields))
    )
    assert [row["n_documents"] for row in records(templates_df, "template")] == [1000]


def test_finds_no_template_when_fields_exceed_threshold(spark):
    assert (
        find_recurring_templates(
            documents(spark, make_templated_lines(20, 200, 61))
        ).count()
        == 0
    )


def test_handles_edge_case_rows(spark):
    unique_lines = [random_text(i, 6) for i in range(20_000)]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "menu"),
            (4, "menu\n \nmenu\nown"),
            (4, "other\nmenu"),
        ],
        *[(5, "again\nagain\nagain")] * 3,
        *[(6, "\nmenu\n".join(unique_lines)), (None, "menu\nnameless")],
    ]
    docs = table(spark, "doc_id long, text string", rows)
    docs = with_conflicting_columns(docs, "dropped_lines", "key", "row", "line")
    cleaned_df = drop_recurring_lines(
        docs, TemplateConfig(min_documents=2, keep_first=False)
    )
    assert cleaned_df.columns == docs.columns
    assert [row["text"] for row in records(cleaned_df, "doc_id", "text")] == [
        *(None, "", "", " \nown", "other"),
        *["again\nagain\nagain"] * 3,
        *("\n".join(unique_lines), "nameless"),
    ]


def test_handles_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).count() == 0


def test_drops_only_boilerplate_from_sample(spark, sample_dir, sample_docs):
    doc_ids_by_line = defaultdict(set)
    for doc in sample_docs:
        for line in doc["text"].split("\n"):
            doc_ids_by_line[tuple(line.split())].add(doc["doc_id"])

    def find_docs_with_similar_line(line: tuple) -> set:
        candidates = (
            other
            for other in doc_ids_by_line
            if (len(other), other[:2]) == (len(line), line[:2])
        )
        similar_lines = (
            c for c in candidates if sum(map(str.__eq__, c, line)) >= 0.4 * len(line)
        )
        return set().union(*map(doc_ids_by_line.get, similar_lines))

    results = records(queries.deduplicated_lines(spark, sample_dir))
    for result, doc in zip(results, sample_docs, strict=True):
        for line_index, line in enumerate(
            tuple(raw.split()) for raw in doc["text"].split("\n")
        ):
            if (
                line
                and len(doc_ids_by_line[line]) >= 5
                and doc["doc_id"] > min(doc_ids_by_line[line])
            ):
                assert line_index in result["dropped_lines"]
            elif line_index in result["dropped_lines"]:
                assert len(find_docs_with_similar_line(line)) >= 5
