"""Detect credentials with regex patterns and a randomness score, using only Spark SQL functions.

Two character-level Markov models are trained on labeled samples: one on random strings and one on ordinary
identifiers. A long run of key-like characters is flagged as a secret if it is much more likely under the first model.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.arrays import literal_array, bind_once
from tenderloom.llm.corpus import documents, sample_by_id
from tenderloom.storage import materialize


@dataclass(frozen=True)
class SecretRule:
    """Flags leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


PATTERN_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
"""The ``kind`` assigned to spans detected by the Markov models."""

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_ALPHABET, _START = "".join(_CHAR_CLASSES), "\0"
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_ALPHABET_SIZE = 128
_PRIOR_WEIGHT = 32
_MIN_SAMPLE_LENGTH = 6
_PHRASE_PATTERN = r"\b[a-z]{2,20}(?: [a-z]{2,20}){1,2}"
_HELD_OUT_ONE_IN, _LOWEST_THRESHOLD = 10, 0.1
# Long runs are processed in chunks of this size because each character becomes an array element.
_CHUNK_LENGTH = 4_096


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of character transitions, indexed by ``128 * previous + next``.

    A run of at least ``min_length`` key-like characters is classified as random if its mean ratio per character is
    at least ``threshold``.
    """

    ratios: list[float]
    min_length: int = 16
    threshold: float = 0.75

    def mean_ratio(self, candidate: Column) -> Column:
        """Return the mean log-likelihood ratio of the random model to the identifier model, in nats per character."""
        ratios = literal_array(self.ratios, "double")

        def add_chunk_score(total: Column, chunk: Column) -> Column:
            return F.aggregate(
                _encode_transitions(chunk),
                total,
                lambda acc, transition: acc + F.get(ratios, transition),
            )

        return F.aggregate(
            F.regexp_extract_all(candidate, F.lit(f".{{1,{_CHUNK_LENGTH}}}"), 0),
            F.lit(0.0),
            add_chunk_score,
        ) / F.length(candidate)


def train_randomness_model(samples: DataFrame, recall: float = 0.97) -> RandomnessModel:
    """Train both Markov models on ``samples`` (``sample``, ``is_random``), ignoring rows with nulls.

    A tenth of the long samples is held out to select the highest threshold that achieves ``recall`` on the random
    ones. One count per label and character bigram is collected to the driver. With no samples, nothing is classified
    as random.
    """
    runs = samples.dropna(subset="is_random").select(
        F.col("is_random").cast("boolean"), _runs("sample", 1)
    )
    runs = materialize(runs, "samples")
    run = F.col("run")
    held_out = (F.length(run) >= RandomnessModel.min_length) & (
        F.crc32(run) % _HELD_OUT_ONE_IN == 0
    )
    transitions = runs.filter(~held_out).select(
        "is_random", F.explode(_encode_transitions(run)).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][tuple(map(chr, divmod(transition, _ALPHABET_SIZE)))] = count

    ratios = [0.0] * _ALPHABET_SIZE**2
    random_probs = _transition_probabilities(counts[True])
    identifier_probs = _transition_probabilities(counts[False])
    for bigram, prob in random_probs.items():
        ratios[_ALPHABET_SIZE * ord(bigram[0]) + ord(bigram[1])] = round(
            math.log(prob / identifier_probs[bigram]), 4
        )
    model = RandomnessModel(ratios)

    positive_scores = runs.filter(held_out & F.col("is_random")).select(
        F.round(model.mean_ratio(run), 2).alias("score")
    )
    histogram = sorted(positive_scores.groupBy("score").count().collect())
    cumulative_counts = accumulate(count for _, count in histogram)
    max_false_negatives = (1 - recall) * sum(count for _, count in histogram)
    thresholds = [
        max(score, _LOWEST_THRESHOLD)
        for (score, _), cumulative in zip(histogram, cumulative_counts)
        if cumulative > max_false_negatives
    ]
    return replace(model, threshold=thresholds[0]) if thresholds else model


def generate_labeled_samples(df: DataFrame, max_documents: int = 2_000) -> DataFrame:
    """Generate labeled training samples from at most ``max_documents`` documents of an unlabeled corpus.

    Identifiers that switch between letters and digits at most once are used as negative samples. Prose contains few
    identifiers, so more are synthesized by formatting its phrases in common naming conventions. Each extracted
    identifier also yields a positive (random) sample: its digest in one of the encodings commonly used for keys.
    """
    docs = documents(df)
    texts = materialize(
        docs.join(sample_by_id(docs.select("doc_id"), max_documents), "doc_id"),
        "sampled_texts",
    )
    runs = texts.select(_runs("text", _MIN_SAMPLE_LENGTH))
    identifiers = runs.filter(
        F.regexp_count("run", F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")) <= 1
    ).distinct()
    base64 = F.rtrim(F.base64(F.unhex(F.md5("run"))), F.lit("="))
    digest = _choose_style_by_hash(
        F.md5("run"),
        base64,
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base64),
        F.lower(base64),
    )
    samples = identifiers.select(
        F.stack(F.lit(2), "run", F.lit(False), digest, F.lit(True)).alias(
            "sample", "is_random"
        )
    )

    phrases = texts.select(
        F.explode(
            F.regexp_extract_all(F.lower("text"), F.lit(_PHRASE_PATTERN), 0)
        ).alias("run")
    ).distinct()
    first_word = F.substring_index("run", " ", 1)
    checksum = F.crc32("run").cast("string")
    capitalized_tail = F.substr(
        F.translate(F.initcap("run"), " ", ""), F.length(first_word) + 1
    )
    delimited_styles = [
        F.translate("run", " ", separator) for separator in ("", "_", "-", "/")
    ]
    camel_case_styles = [
        F.concat(head, capitalized_tail)
        for head in (first_word, F.initcap(first_word), F.upper(first_word))
    ]
    numbered = F.concat_ws("-", first_word, checksum, F.right(checksum, F.lit(2)))
    dash_padded = F.rpad(first_word, 12, "-")
    synthetic_identifier = _choose_style_by_hash(
        *delimited_styles,
        *map(F.upper, delimited_styles[:2]),
        *camel_case_styles,
        numbered,
        dash_padded,
    )
    return samples.union(phrases.select(synthetic_identifier, F.lit(False)))


def find_secrets(
    df: DataFrame, model: RandomnessModel, rules: Sequence[SecretRule] = PATTERN_RULES
) -> DataFrame:
    """Return each ``doc_id`` with its secret ``spans`` (``kind``, ``start`` and exclusive ``end``, in code points).

    A rule's span covers the full match. Random runs are reported with kind :data:`RANDOM_KIND`, even if a rule also
    matches them. Spans are sorted by start, then by rule. Null or empty text has no spans. Rows are deduplicated by
    ``doc_id``, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    docs = documents(df)
    match = F.col("match")
    rule_index = F.col("rule")
    rules = [
        *rules,
        SecretRule(RANDOM_KIND, f"{_KEY_CHAR_PATTERN}{{{model.min_length},}}"),
    ]
    matches_per_rule = F.posexplode(
        F.array(*[_extract_matches(rule.pattern) for rule in rules])
    ).alias("rule", "found")
    matches = docs.select("doc_id", matches_per_rule).select(
        "doc_id", "rule", F.posexplode("found").alias("place", "found")
    )
    matches = matches.select("doc_id", "rule", "place", "found.*").filter(
        match.isNotNull()
    )

    is_secret = F.when(
        rule_index == len(rules) - 1, model.mean_ratio(match) >= model.threshold
    )
    for i, rule in enumerate(rules[:-1]):
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        is_secret = is_secret.when(rule_index == i, F.length(value) >= rule.min_length)
    flagged = matches.withColumns(
        {"passes": is_secret, "length": F.length(match)}
    ).drop("match")

    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "rule").orderBy("place")
    )
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "rule", "end")
    secret_matches = flagged.withColumn("end", end).filter("passes")
    spans_by_doc = secret_matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )

    def label_span(span: Column) -> Column:
        kind = F.get(F.lit([rule.kind for rule in rules]), span["rule"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.coalesce(F.transform("spans", label_span), F.array())
    return (
        docs.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select("doc_id", spans.alias("spans"))
    )


def _transition_probabilities(counts: Counter) -> dict[tuple[str, str], float]:
    """Estimate the smoothed probability of each character given the previous one.

    Half of the probability comes from character-class transitions, so that words in languages missing from the
    samples do not look random. The other half is a bigram estimate that backs off to unigram frequencies after a
    rare character.
    """
    unigram_counts = {
        char: 1 + sum(counts[previous, char] for previous in _ALPHABET)
        for char in _ALPHABET
    }
    prior = {
        char: _PRIOR_WEIGHT * n / sum(unigram_counts.values())
        for char, n in unigram_counts.items()
    }
    probs = {}
    for previous_class in (_START, *_CHAR_CLASSES):
        class_counts = {
            char_class: 1
            + sum(counts[bigram] for bigram in product(previous_class, char_class))
            for char_class in _CHAR_CLASSES
        }
        class_probs = {
            char: n / sum(class_counts.values()) / len(char_class)
            for char_class, n in class_counts.items()
            for char in char_class
        }
        for previous in previous_class:
            total = _PRIOR_WEIGHT + sum(counts[previous, char] for char in _ALPHABET)
            for char in _ALPHABET:
                bigram_prob = (counts[previous, char] + prior[char]) / total
                probs[previous, char] = (bigram_prob + class_probs[char]) / 2
    return probs


def _choose_style_by_hash(*styles: Column) -> Column:
    return F.elt(1 + F.pmod(F.hash("run"), F.lit(len(styles))), *styles)


def _runs(text_col: str, min_length: int) -> Column:
    pattern = F.lit(f"{_KEY_CHAR_PATTERN}{{{min_length},{_CHUNK_LENGTH}}}")
    return F.explode(F.regexp_extract_all(text_col, pattern, 0)).alias("run")


def _encode_transitions(text: Column) -> Column:
    """Encode each (previous, current) character pair as an integer, using 0 as the previous code at the start."""

    def encode_bigrams(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: _ALPHABET_SIZE * F.coalesce(F.get(codes, i - 1), F.lit(0))
            + code,
        )

    return bind_once(
        F.transform(F.split(text, ""), lambda char: F.ascii(char)), encode_bigrams
    )


def _extract_matches(pattern: str) -> Column:
    """Extract each ``match`` and the length of the preceding ``gap``. Gaps are only computed for texts with a match."""

    def with_gaps(matches: Column) -> Column:
        def to_struct(match: Column, gap: Column) -> Column:
            return F.struct(match.alias("match"), F.length(gap).alias("gap"))

        return F.when(
            F.size(matches) > 0,
            F.zip_with(matches, F.split("text", pattern), to_struct),
        )

    return bind_once(F.regexp_extract_all("text", F.lit(pattern), 0), with_gaps)
