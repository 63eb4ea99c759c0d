import zlib

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    random_text,
    records,
    table,
    with_conflicting_columns,
)
from txnflow.llm import queries
from txnflow.llm.language import viterbi_path, identify_languages, train_language_model

# Synthetic languages: two in Latin script, and one each in Cyrillic and Devanagari.
SYLLABLES = {
    "aa": "ka ko ku ma mo mu ta to".split(),
    "bb": "ei sch ver ung ich ze".split(),
    "cy": "да не ло ми ск ое".split(),
    "dv": "कि मा रे सु हैं".split(),
}


def generate_language_text(lang: str, count: int, seed: int = 99) -> str:
    return random_text(seed, count, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 200, seed))
        for lang in SYLLABLES
        for seed in range(3)
    ]
    rows += [(None, "zzz qqq"), ("mute", None), ("mute", "123"), rows[0]]
    return train_language_model(table(spark, "lang string, text string", rows))


@pytest.mark.parametrize("n_words", [1, 2, 7, 60, 2500])
@pytest.mark.parametrize("penalty", [0.5, 3, 12])
def test_viterbi_path_score_matches_naive_implementation(n_words, penalty):
    scores = np.random.default_rng(n_words).integers(-6, 1, (4, n_words)).astype(float)
    best_scores = scores[:, 0]
    for word_scores in scores.T[1:]:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + word_scores
    runs = viterbi_path(scores, penalty)
    assert [start for start, _, _ in runs] + [n_words] == [0] + [
        end for _, end, _ in runs
    ]
    path_score = sum(scores[lang, start:end].sum() for start, end, lang in runs)
    assert path_score - penalty * (len(runs) - 1) == best_scores.max()


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == sorted(SYLLABLES)


def test_spans_split_at_language_and_script_changes(spark, model):
    parts = [("aa", 30), ("bb", 60), ("cy", 1), ("bb", 20), ("dv", 5)]
    texts = [f"{generate_language_text(lang, count)} 😀 " for lang, count in parts]
    boundaries = np.cumsum([0, *map(len, texts)]).tolist()
    (result,) = records(identify_languages(documents(spark, ["".join(texts)]), model))
    assert result["spans"] == [
        {"start": start, "end": end, "lang": lang}
        for start, end, (lang, _) in zip(boundaries, boundaries[1:], parts)
    ]
    assert result["lang_pred"] == "bb"
    assert 0.6 < result["score"] < 0.9


def test_switch_penalty_suppresses_span_for_single_loanword(spark, model):
    docs = documents(
        spark,
        [
            f"{generate_language_text('aa', 10)} schverung {generate_language_text('aa', 10)}"
        ],
    )
    assert len(records(identify_languages(docs, model))[0]["spans"]) == 1
    assert (
        len(records(identify_languages(docs, model, switch_penalty=0.5))[0]["spans"])
        == 3
    )


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 ... \u0301",
        "καλημέρα",
        generate_language_text("bb", 300_000),
    ]
    texts += ["KAKO", "KAKO", "\u0301\u0301kako"]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "spans", "lang_pred"
    )
    results = records(identify_languages(docs, model))
    assert [(r["lang_pred"], round(r["score"]), len(r["spans"])) for r in results] == [
        *[("und", 0, 0)] * 3,
        ("aa", 0, 1),
        ("bb", 1, 1),
        *[("aa", 1, 1)] * 3,
    ]


def test_handles_empty_input_and_null_ids(spark, model):
    assert records(identify_languages(documents(spark, []), model)) == []
    empty_model = train_language_model(table(spark, "lang string, text string", []))
    docs = table(spark, "doc_id long, text string", [(None, "kako")])
    assert records(identify_languages(docs, empty_model)) == [
        {"doc_id": None, "lang_pred": "und", "score": 0.0, "spans": []}
    ]


def test_held_out_accuracy(spark, sample_dir, sample_docs):
    results = records(queries.document_languages(spark, sample_dir))
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1 for doc in sample_docs]
    assert [result["held_out"] for result in results] == held_out
    assert all(0 <= result["score"] <= 1 for result in results)
    is_correct = [
        r["lang_pred"] == doc["lang"]
        for r, doc in zip(results, sample_docs)
        if r["held_out"]
    ]
    assert np.mean(is_correct) > 0.97
