"""Test language identification on held-out texts and against naive Bayes without hashing."""

import math
from collections import Counter

import pytest

from tests.llm.corpus import documents, text
from tests.support.compare import to_sorted_tuples
from wirewatch.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

LANGUAGES = ("de", "en", "ru")


def make_labelled_docs(spark, rows):
    return documents(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text(n, 80, lang), lang) for lang in LANGUAGES for n in range(20)]
    rows += [(1, None, "xx"), (2, "123", "xx"), (None, "no label", None)]
    return train_language_model(make_labelled_docs(spark, rows))


def test_classifies_held_out_texts_regardless_of_label(spark, model):
    rows = [
        (n, text(("new", n), 4 + n, LANGUAGES[n % 3]).title(), "xx") for n in range(150)
    ]
    rows += [(150, f"{text('start', 2000, 'en')} {text('rest', 300_000, 'de')}", None)]
    predictions = to_sorted_tuples(
        identify_languages(make_labelled_docs(spark, rows), model)
    )
    assert model.languages == list(LANGUAGES)
    assert [row[:2] for row in predictions] == [
        (n, LANGUAGES[n % 3]) for n in range(151)
    ]
    assert all(0.9 < row[2] <= 1 for row in predictions)


def test_scores_match_reference_naive_bayes(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f"  {text}    "
        return Counter(
            padded[pos : pos + n] for pos in range(len(text) + 4) for n in (1, 2, 3)
        )

    examples = {"aa": "abc abd", "bb": "abd bed bad"}
    counts_by_lang = {lang: count_ngrams(example) for lang, example in examples.items()}
    vocabulary = counts_by_lang["aa"] | counts_by_lang["bb"]
    likelihoods = {
        lang: math.prod(
            ((counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary)))
            ** (n / 3)
            for ngram, n in count_ngrams("ab cz").items()
            if ngram in vocabulary
        )
        for lang, counts in counts_by_lang.items()
    }
    trained_model = train_language_model(
        make_labelled_docs(spark, [(0, t, lang) for lang, t in examples.items()])
    )
    ((_, lang, score),) = identify_languages(
        documents(spark, [(1, "AB, cz")]), trained_model
    ).collect()
    assert lang == max(likelihoods, key=likelihoods.get)
    assert score == pytest.approx(
        likelihoods[lang] / sum(likelihoods.values()), abs=1e-5
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 ?! 😀"),
        (None, "ость"),
        (4, "keitß"),
        (4, "keitß"),
    ]
    docs = documents(spark, rows)
    predictions = to_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred"
    )
    assert predictions == [
        (None, "ru"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "de"),
        (4, "de"),
    ]
    filtered_df = filter_by_language_score(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and to_sorted_tuples(filtered_df, "doc_id", "text") == rows[3:]
    )


def test_drops_text_in_unknown_script_despite_high_score(spark, model):
    # Synthetic test data.
    greek = "το φως και η σκιά στο νερό " * 40
    rows = [
        (1, greek),
        (2, "山川日月風雨花鳥" * 40),
        (3, f"{text('quoting', 300)} {greek[:200]}"),
    ]
    docs = documents(spark, rows)
    assert identify_languages(docs, model).where("doc_id = 1").first().score > 0.9
    assert to_sorted_tuples(filter_by_language_score(docs, model), "doc_id") == [(3,)]


def test_tie_resolves_to_first_language_and_is_dropped(spark):
    docs = make_labelled_docs(spark, [(1, "same", "bb"), (2, "same", "aa")])
    trained_model = train_language_model(docs)
    assert to_sorted_tuples(identify_languages(docs, trained_model)) == [
        (1, "aa", 0.5),
        (2, "aa", 0.5),
    ]
    assert filter_by_language_score(docs, trained_model).isEmpty()
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(docs, max_languages=1)


def test_handles_empty_training_set(spark):
    empty_model = train_language_model(make_labelled_docs(spark, []))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert to_sorted_tuples(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert to_sorted_tuples(filter_by_language_score(docs, empty_model), "doc_id") == [
        (1,)
    ]
