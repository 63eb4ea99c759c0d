from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import random_text, records, table, with_conflicting_columns
from txnflow.llm.corpus import resolve_tokenizer_path
from txnflow.llm.queries import WORD_TOKENIZER

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    footer = f"\n{random_text(99, 12)}"
    bodies = {i: random_text(i, 100) for i in range(40)} | {40: random_text(40, 30_000)}
    texts = {i: body + footer for i, body in bodies.items()}
    texts |= {
        50: None,
        51: "",
        52: "spam " * 80,
        53: footer,
        54: bodies[1],
        55: f"{bodies[2]} end",
    }
    rows = [(i, text, None, ["a", "b", None][i % 3], None) for i, text in texts.items()]
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, [*rows, rows[3]]), "position", "ids"
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs)
    assert {result.schema.simpleString() for result in results[:-1]} == {
        table(spark, DOCS_SCHEMA, []).schema.simpleString()
    }

    filtered, line_deduped, near_deduped = (
        {row["doc_id"]: row for row in records(df)} for df in results[:3]
    )
    assert filtered.keys() == texts.keys() - {50, 51, 52}
    assert line_deduped.keys() == filtered.keys() - {53}
    assert [(line_deduped[i]["text"], line_deduped[i]["n_chars"]) for i in (0, 1)] == [
        (text, len(text)) for text in (texts[0], bodies[1])
    ]
    assert near_deduped.keys() == bodies.keys()

    mixed = results[3].toArrow().to_pylist()
    doc_counts = Counter(row["doc_id"] for row in mixed)
    assert {doc_counts[i] for i in bodies if i % 3 != 1} == {3}
    assert {doc_counts[i] for i in bodies if i % 3 == 1} == {0, 1}

    reference = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    encoded = records(results[4], "shard", "shard_offset", "row_in_shard")
    assert [row["ids"] for row in encoded] == [
        reference.encode(row["text"]).ids for row in mixed
    ]
    assert all(row["decoded"] == reference.decode(row["ids"], False) for row in encoded)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    table(spark, DOCS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
