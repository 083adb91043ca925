import zlib

import pytest

from tests.llm.corpora import (
    TextGenerator,
    assert_columns_preserved,
    create_documents_df,
    table_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from wardlens.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from wardlens.llm.queries import language_id

# Four synthetic languages. The last is written without spaces.
SYLLABLES = {
    "aa": "ka lo mi ren tu",
    "bb": "sch ung ei der tz",
    "cc": "ción ñe os lo ía",
    "dd": "語 文 字 本 人",
}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    text = TextGenerator(seed, SYLLABLES[language]).text(num_words)
    return text.replace(" ", "") if language == "dd" else text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(1, 6)
    ]
    rows += [(None, "aa"), ("", "bb"), (generate_text("aa", 50), None)]
    return train_language_model(create_df(spark, rows, "text string, lang string"))


def collect_predictions(spark, model, *texts):
    return sorted(
        identify_languages(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    )


def test_accuracy_on_held_out_documents(spark, sample_corpus):
    labels = dict(table_rows(sample_corpus, "documents", "doc_id", "lang"))
    rows = language_id(spark, sample_corpus).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(b"%d" % key) % 4 == 2 for key in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_predicts_single_language_for_monolingual_text(spark, model):
    rows = collect_predictions(
        spark, model, *(generate_text(language, 12).upper() for language in SYLLABLES)
    )
    assert [row.mixture for row in rows] == [
        [(language, 1.0)] for language in SYLLABLES
    ]
    assert all(row.score > 0.99 for row in rows)


def test_estimates_language_proportions_for_multilingual_text(spark, model):
    (row,) = collect_predictions(
        spark,
        model,
        " ".join(
            [
                generate_text("aa", 100),
                generate_text("bb", 600),
                generate_text("cc", 300),
            ]
        ),
    )
    assert [component.lang for component in row.mixture] == ["bb", "cc", "aa"]
    assert [component.share for component in row.mixture] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.02
    )
    assert (row.lang_pred, row.score) == row.mixture[0]


def test_single_foreign_word_does_not_add_language_to_mixture(spark, model):
    (row,) = collect_predictions(spark, model, generate_text("aa", 500) + " schung")
    assert row.mixture == [("aa", 1.0)]


def test_long_text_is_scored_without_truncation(spark, model):
    (row,) = collect_predictions(
        spark, model, generate_text("aa", 100_000) + " " + generate_text("bb", 200_000)
    )
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(2 / 3, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, model):
    *undetermined, unknown_script = collect_predictions(
        spark, model, None, "", "12 345 -- !", "🧪 …", "щ"
    )
    assert {(row.lang_pred, row.score, len(row.mixture)) for row in undetermined} == {
        ("und", 0, 0)
    }
    assert unknown_script.lang_pred in SYLLABLES


def test_filter_returns_passing_rows_unchanged(spark, model):
    multilingual_text = " ".join(
        generate_text(language, 100) for language in ("aa", "bb", "cc")
    )
    rows = [
        (None, generate_text("aa", 9)),
        (1, generate_text("bb", 9)),
        (1, generate_text("bb", 9)),
        (2, None),
        (3, "42"),
        (4, multilingual_text),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in filtered_df.collect()) == [
        "1",
        "1",
        "None",
    ]
    assert_columns_preserved(identify_languages(docs, model), "score")


def test_handles_empty_inputs(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    untrained_model = train_language_model(
        create_df(spark, [], "text string, lang string")
    )
    assert [
        row.lang_pred for row in collect_predictions(spark, untrained_model, "words")
    ] == ["und"]


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(
            create_df(
                spark, [("a", "x"), ("b", "y"), ("c", "z")], "text string, lang string"
            ),
            2,
        )
