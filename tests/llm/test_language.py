import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.language import fit_language_model, identify_languages
from shelfrank.sources.tables import read_table, create_local_dataframe, write_table
from tests.llm.support import documents, with_clashing_columns
from tests.support import rows

# Synthetic syllables. Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "ko ri sten vik ul ør",
    "sv": "ko ri sten vik ul är",
    "no": "ko ri sten vik ul kje",
    "es": "la mo pe dia tu ción",
    "pt": "la mo pe dia tu ção",
    "xx": "ши ва го",
}


def generate_text(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    train_rows = [
        (n, generate_text(rng, lang, rng.randint(5, 60)), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    edge_case_rows = [
        train_rows[0],
        (900, None, "da"),
        (901, "ko ri", None),
        (None, "ko", "sv"),
        (902, "12 34", "zz"),
    ]
    train_df = create_local_dataframe(
        spark, train_rows + edge_case_rows, "doc_id long, text string, lang string"
    )
    return fit_language_model(with_clashing_columns(train_df))


def test_fits_one_classifier_per_language_pair_within_each_family(model):
    assert dict(zip(model.families, map(len, model.duel_machines))) == {
        "germanic": 3,
        "romance": 1,
        "xx": 0,
    }


def test_distinguishes_closely_related_languages(spark, model):
    rng, languages = Random(1), [*SYLLABLES] * 20
    predictions = rows(
        identify_languages(
            documents(
                spark, [generate_text(rng, lang, 40).upper() for lang in languages]
            ),
            model,
        )
    )
    assert [language for _, language, _, _ in predictions] == languages
    assert all(0.5 < score <= 1 for _, _, score, _ in predictions)


def test_prediction_uses_full_text_and_is_independent_of_adjacent_rows(spark, model):
    rng = Random(2)
    long_text = generate_text(rng, "es", 2000) + " " + generate_text(rng, "sv", 200_000)
    short_text = generate_text(rng, "pt", 3)
    predictions = rows(
        identify_languages(
            documents(
                spark, [short_text, long_text, short_text, "x", short_text]
            ).coalesce(1),
            model,
        )
    )
    assert predictions[1][1] == "sv"
    assert predictions[0][1:] == predictions[2][1:] == predictions[4][1:]


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_clashing_columns(
        documents(spark, [(1, None), (1, ""), (None, "12 + 3 … ©"), (2, "ш")])
    )
    assert rows(identify_languages(docs_df, model), "lang_pred")[:3] == [("und",)] * 3
    assert rows(
        identify_languages(docs_df, model).where("score > 0"), "doc_id", "lang_pred"
    ) == [(2, "xx")]
    assert rows(identify_languages(docs_df.limit(0), model)) == []


def test_fits_on_empty_or_single_language_training_data(spark):
    docs_df = documents(spark, ["some words"])
    assert rows(
        identify_languages(docs_df, fit_language_model(docs_df.limit(0))), "lang_pred"
    ) == [("und",)]
    assert rows(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred", "score"
    ) == [("en", 1.0)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs_df = read_table(spark, data_dir, "documents")
    result_pdf = queries.language_id(spark, data_dir).join(docs_df, "doc_id").toPandas()
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.97

    masked_lang = F.when(
        F.col("doc_id").isin(result_pdf[result_pdf.held_out].doc_id.tolist()), "hidden"
    ).otherwise(F.col("lang"))
    write_table(
        docs_df.withColumns({"lang": masked_lang, "source": F.lit("")}),
        str(tmp_path),
        "documents",
    )
    masked_predictions = rows(
        queries.language_id(spark, str(tmp_path)), "doc_id", "lang_pred"
    )
    assert masked_predictions == sorted(zip(result_pdf.doc_id, result_pdf.lang_pred))
