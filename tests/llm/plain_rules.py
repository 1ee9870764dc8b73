"""Pure-Python reference implementations of the count-based text rules, used to verify the Spark jobs."""

import hashlib
import math
import string
from collections import Counter, defaultdict

from tests.llm.texts import words_of

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def _repeated_word_indices(words, length, ngram_counts):
    starts = [
        start
        for start, ngram in enumerate(_ngrams(words, length))
        if ngram_counts[ngram] > 1
    ]
    return {i for start in starts for i in range(start, start + length)}


def unigram_scores(texts, held_out):
    """Return (ID, held-out flag, token count, in-vocabulary count, training token count, log probability) per text."""
    doc_tokens = [[*words_of((text or "").translate(_LOWER)), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    scores = [
        sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        for tokens in doc_tokens
    ]
    in_vocab_counts = [
        sum(token in counts for token in tokens) for tokens in doc_tokens
    ]
    return [
        (i, held_out[i], len(doc_tokens[i]), in_vocab_counts[i], total, scores[i])
        for i in range(len(texts))
    ]


def quality_measures(text):
    """Return counts of words, word characters, symbols, duplicate lines and repeated words, plus a rejection flag."""
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    characters = "".join(words)
    n_repeated = len(_repeated_word_indices(words, 5, Counter(_ngrams(words, 5))))
    counts = (
        len(words),
        len(characters),
        sum(map(characters.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 10 or 100 * n_repeated > 20 * len(words)


def repeated_passages(texts):
    """Yield (ID, word count, count of words in repeated 35-grams, digest of the remaining words) per text."""
    ngram_counts = Counter(
        ngram for text in texts for ngram in _ngrams(words_of(text), 35)
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_indices = _repeated_word_indices(words, 35, ngram_counts)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), _sha256(
            " ".join(retained_words)
        )


def shared_lines(texts):
    """Yield (ID, line count, count of lines duplicated from earlier texts, digest of the remaining lines) per text."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            doc_ids_by_line[key := line.strip(" \t\n\v\f\r").translate(_LOWER)].add(
                doc_id
            )
            retained_lines += [line] * (
                len(key) < 10 or doc_ids_by_line[key] == {doc_id}
            )
        yield doc_id, len(lines), len(lines) - len(retained_lines), _sha256(
            "\n".join(retained_lines)
        )
