"""Phrase counts of words against those of whole texts."""

import math

import pytest

from ferry.llm import language

SAMPLES = {"en": " two words with more text after one start ", "fr": " un mot et deux mots de plus "}


def judged(text, automata):
    """Language and score from every word of the text, one after another."""
    whole = (text or "").lower()
    words = ["".join(c if c.isalpha() else " " for c in word).split() for word in whole.split()]
    if not any(words):
        return "und", 0.0
    bits = sorted((math.log2(len(SAMPLES[n]) + 1) * sum(a.phrases(f" {w} ") for run in words for w in run) / len(whole), n) for n, a in automata.items())
    return bits[0][1], bits[1][0] / (bits[0][0] + bits[1][0])


def test_languages_equal_those_of_all_words_counted_apart(documents):
    automata = {name: language.SuffixAutomaton(sample) for name, sample in SAMPLES.items()}
    found = language.identify(documents.union(documents), SAMPLES).collect()
    assert len(found) == 2 * documents.count()
    for row in found:
        name, score = judged(row.text, automata)
        assert (row.lang_pred, row.score) == (name, pytest.approx(score))


def test_a_word_is_parsed_once_whatever_stands_around_it():
    parsed = []

    class Watched(language.SuffixAutomaton):
        def phrases(self, text):
            parsed.append(text)
            return super().phrases(text)

    table = language.PhraseTable([Watched(" two words "), Watched(" un mot ")])
    rows = [table[word] for word in language._LETTERS.findall("words, (two) words! two; words")]
    assert parsed == [" words ", " words ", " two ", " two "]
    assert table.counts[rows].sum(axis=0).tolist() == [5, sum(Watched(" un mot ").phrases(f" {w} ") for w in ("words", "two", "words", "two", "words"))]
