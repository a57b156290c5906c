"""Character-level Markov models of random strings and ordinary identifiers, using only Spark expressions."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.tables import select_id_and_text

# State 0 represents both the start of a string and any character not listed here.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CLASS_OF_STATE = (
    0,
    *(class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) for _ in chars),
)
_NUM_STATES = len(_CLASS_OF_STATE)
# Interpolation weight of the character-class transition probability, which smooths unseen character pairs.
_CLASS_SMOOTHING_WEIGHT = 0.1

# Common words in identifiers and paths, included because a prose corpus may lack them.
_PROGRAMMING_WORDS = """
    abstract access account action adapter address application array async attribute authentication batch bean buffer
    builder button by cache calculate callback check child class click client column command component config connection
    context controller convert count create current customer data database debug default delete description directory
    document download element error event example exception execute export factory fetch field file filter find format
    function get global group handler header helper http id image index initialize input instance interface internal
    item java job json key layout length library list listener local logger manager map maximum message method minimum
    model module name network next null number object offset option output package page parameter parse path payment
    pointer private process product project property provider proxy public python query queue read record remove
    repository request resource response result retry row schema search server service session set size source split
    state status stream string support switch system table target template test text thread timeout to type update url
    user utility validate value variable version view widget window with worker wrapper write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """``log_ratios[previous * states + next]`` is a transition's log probability ratio, random versus ordinary."""

    log_ratios: tuple[float, ...]

    def score(self, value_sql: str) -> str:
        """Return SQL for a string's log-likelihood ratio in nats. A positive score suggests a random string."""
        ratio_sql = f"from_json('{list(self.log_ratios)}', 'array<double>')[walk.state * {_NUM_STATES} + state]"
        merge_sql = f"(walk, state) -> struct(state, walk.total + {ratio_sql} AS total)"
        return f"aggregate({_encode_states(value_sql)}, struct(0 AS state, 0D AS total), {merge_sql}).total"


def _encode_states(value_sql: str) -> str:
    return f"transform(split({value_sql}, ''), symbol -> instr('{_ALPHABET}', symbol))"


def _log_probabilities(transition_counts: Counter[tuple[int, int]]) -> list[float]:
    """Return transition log probabilities in row-major order, interpolating character and class frequencies."""
    out_counts, in_counts, class_pair_counts, class_out_counts, class_in_counts = (
        Counter() for _ in range(5)
    )
    for (src, dst), count in transition_counts.items():
        out_counts[src] += count
        in_counts[dst] += count
        class_pair_counts[_CLASS_OF_STATE[src], _CLASS_OF_STATE[dst]] += count
        class_out_counts[_CLASS_OF_STATE[src]] += count
        class_in_counts[_CLASS_OF_STATE[dst]] += count

    def estimate_probability(src: int, dst: int) -> float:
        src_class = _CLASS_OF_STATE[src]
        dst_class = _CLASS_OF_STATE[dst]
        class_prob = (class_pair_counts[src_class, dst_class] + 1) / (
            class_out_counts[src_class] + len(_CHAR_CLASSES) + 1
        )
        backoff_prob = (
            class_prob
            * (in_counts[dst] + 1)
            / (class_in_counts[dst_class] + _CLASS_OF_STATE.count(dst_class))
        )
        char_prob = (transition_counts[src, dst] + backoff_prob) / (out_counts[src] + 1)
        return (
            1 - _CLASS_SMOOTHING_WEIGHT
        ) * char_prob + _CLASS_SMOOTHING_WEIGHT * backoff_prob

    return [
        math.log(estimate_probability(src, dst))
        for src in range(_NUM_STATES)
        for dst in range(_NUM_STATES)
    ]


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on ``value`` strings labelled by the boolean ``is_random``, skipping rows with nulls.

    Only the 2 x 67 x 67 transition counts are collected to the driver. Without samples, every score is zero.
    """
    state_sequences = samples.selectExpr(
        "is_random", f"{_encode_states('value')} AS states"
    )
    transitions = state_sequences.selectExpr(
        "is_random",
        "inline(transform(states, (after, i) -> struct(coalesce(get(states, i - 1), 0) AS before, after)))",
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, src, dst, count in (
        transitions.dropna().groupBy("is_random", "before", "after").count().collect()
    ):
        counts[is_random][src, dst] = count
    logp_pairs = zip(
        _log_probabilities(counts[True]), _log_probabilities(counts[False]), strict=True
    )
    return RandomnessModel(
        tuple(
            round(random_logp - ordinary_logp, 4)
            for random_logp, ordinary_logp in logp_pairs
        )
    )


def bootstrap_samples(
    docs: DataFrame, sample_documents: int = 200, generic_names: int = 10_000
) -> DataFrame:
    """Generate synthetic labelled samples for a corpus that has no hand-labelled secrets.

    Distinct words from about ``sample_documents`` documents, plus ``generic_names`` programming words, are combined
    into identifiers in common naming styles. Equally many random strings are built from hashes in common key encodings.
    """

    def choose_by_hash(salt: int, *choices: str) -> str:
        return f"elt(int(pmod(xxhash64(seed, {salt}), {len(choices)})) + 1, {', '.join(choices)})"

    def choose_word(salt: int) -> str:
        return f"split('{' '.join(_PROGRAMMING_WORDS)}', ' ')[pmod(xxhash64(seed, {salt}), {len(_PROGRAMMING_WORDS)})]"

    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(docs.count(), 1)))
        < sample_documents
    )
    words = (
        select_id_and_text(docs)
        .filter(is_sampled)
        .selectExpr("explode(regexp_extract_all(text, '[A-Za-z]{2,24}', 0)) AS b")
    )
    corpus_words = words.selectExpr(
        "xxhash64(lower(b)) AS seed", "lower(b) AS b"
    ).distinct()
    generic_words = (
        docs.sparkSession.range(generic_names)
        .toDF("seed")
        .selectExpr("seed", f"{choose_word(0)} AS b")
    )
    components = corpus_words.union(generic_words).selectExpr(
        "*",
        f"{choose_word(1)} AS a",
        f"{choose_by_hash(2, 'b', choose_word(3), choose_word(3))} AS c",
        "string(pmod(seed, 2100)) AS number",
        "sha2(string(seed), 256) AS hex",
        "left(base64(unhex(sha2(string(seed), 256))), 32) AS base64",
    )
    identifier_sql = choose_by_hash(
        4,
        "concat(a, initcap(b), initcap(c))",
        "concat(initcap(a), initcap(b), initcap(c))",
        "concat(b, initcap(a), initcap(c), number)",
        "concat_ws('_', a, b, c)",
        "upper(concat_ws('_', a, b, c))",
        "upper(concat(b, c))",
        "concat_ws('-', a, b, c, number)",
        "concat_ws('/', a, number, b, c)",
        "concat(b, c, a)",
        "concat_ws('_', b, pmod(seed, 100000000), a)",
    )
    random_string_sql = choose_by_hash(
        5,
        "base64",
        "translate(base64, '+/', '-_')",
        "translate(base64, '+/', '')",
        "upper(translate(base64, '+/', ''))",
        "lower(translate(base64, '+/', ''))",
        "left(hex, 32)",
        "upper(left(hex, 16))",
    )
    return components.selectExpr(
        f"stack(2, {identifier_sql}, false, {random_string_sql}, true) AS (value, is_random)"
    )
