"""Secret detection and redaction using only built-in Spark functions.

Three regexes detect secrets with a recognizable format. Every other long token and long path segment is tested
for randomness: its encoding is inferred, and a set of statistical tests checks whether it could be uniformly
random over that alphabet. Passing is weak evidence, since short identifiers often pass too. Tokens that pass
are therefore also scored against a model of identifiers and paths, giving a p-value for the null hypothesis
that the token is an ordinary identifier. Short tokens give weaker evidence than long ones, so the threshold is
chosen per length bucket by running the Benjamini-Hochberg procedure over the whole corpus. This controls the
false discovery rate: the expected fraction of reported tokens that are just identifiers.
"""

import math
import string
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_max,
    array_prepend,
    cbrt,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    instr,
    least,
    lit,
    log,
    log10,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from ticklake.functions.reuse import bind, evaluate_once

# Span kinds, in tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
SEGMENT = r"[A-Za-z0-9+_-]{20,}"

# The RFC 4648 alphabets plus base 36 and base 62. A token uses the first one that contains all its characters.
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_uppercase + string.ascii_lowercase,
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
)
# Significance level: the fraction of truly random tokens that the randomness tests reject.
RANDOMNESS_TEST_ALPHA = 0.001
# A token is treated as a path if a segment's log-likelihood ratio exceeds the whole token's by more than this.
PATH_LOG_LIKELIHOOD_THRESHOLD = 4.0

# Markov model of identifiers: the character classes and their transition probabilities. Rows are the previous
# state: lowercase letter, single uppercase letter, digit, separator or start, and consecutive uppercase letter.
CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
CLASS_TRANSITION_PROBS = (
    (0.80, 0.10, 0.02, 0.08),
    (0.78, 0.16, 0.03, 0.03),
    (0.10, 0.15, 0.55, 0.20),
    (0.60, 0.26, 0.12, 0.02),
    (0.10, 0.76, 0.03, 0.11),
)
# English letter frequencies (a to z, in percent), and the weight of the uniform distribution used to smooth them.
LETTER_FREQUENCY_PERCENTS = (
    *(8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4),
    *(6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1),
)
UNIFORM_LETTER_WEIGHT = 0.15

# P-values are binned on a logarithmic grid so that Benjamini-Hochberg needs no global sort of the tokens.
GRID_STEPS_PER_DECADE, GRID_STEPS = 20, 400
SCAN_CHUNK_SIZE = 256


def learn_thresholds(
    documents: DataFrame, false_discovery_rate: float = 0.01
) -> dict[int, float]:
    """Compute the maximum ``name_p_value`` at which a token is reported, for each length bucket.

    Tokens and path segments are deduplicated, so each counts as one hypothesis. At most one row per bucket
    and grid step is collected to the driver. Buckets with no reported tokens are omitted.
    """
    token = col("token")
    tokens = documents.select(
        explode(regexp_extract_all(col("text"), lit(TOKEN), 0)).alias("token")
    )
    segments_and_token = array_append(regexp_extract_all(token, lit(SEGMENT), 0), token)
    candidates = (
        tokens.select(explode(segments_and_token).alias("token"))
        .filter(_has_mixed_char_classes(token))
        .distinct()
    )
    p_values = candidates.select(
        _length_bucket(token).alias("band"),
        evaluate_once(name_p_value(token)).alias("p"),
    )
    step = floor(
        -GRID_STEPS_PER_DECADE * log10(greatest("p", lit(_grid_threshold(GRID_STEPS))))
    )
    histogram = defaultdict(dict)
    for bucket, step, count in p_values.groupBy("band", step).count().collect():
        histogram[bucket][step] = count
    thresholds = {
        bucket: benjamini_hochberg(counts, false_discovery_rate)
        for bucket, counts in histogram.items()
    }
    return {
        bucket: threshold
        for bucket, threshold in thresholds.items()
        if threshold is not None
    }


def benjamini_hochberg(counts: Mapping[int, int], rate: float) -> float | None:
    """Return the largest grid value ``t`` with ``t <= rate * (fraction of p-values <= t)``, given counts per step."""
    cumulative_count = total = sum(counts.values())
    for step in range(GRID_STEPS + 1):
        if _grid_threshold(step) <= rate * cumulative_count / total:
            return _grid_threshold(step)
        cumulative_count -= counts.get(step, 0)
    return None


def find_secrets(
    documents: DataFrame,
    thresholds: Mapping[int, float],
    whole_assignments: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) structs, sorted by start and then kind.

    Offsets are zero-based code point positions, and the end is exclusive. An assignment's span covers only the
    value to redact. With ``whole_assignments`` it covers the full match, from the keyword to the end of the value.
    Spans of different kinds may overlap, but a random token with the same span as a regex match is listed once.
    Empty or null text yields an empty array. Every row is kept, and an existing ``secrets`` column is replaced.
    """
    spans = _find_secret_spans(coalesce("text", lit("")), thresholds, whole_assignments)
    return documents.withColumn("secrets", evaluate_once(spans))


def redacted(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each secret, or group of overlapping secrets, in ``text`` with ``placeholder``. Preserves nulls."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def redact_span(span: Column, i: Column) -> Column:
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), lit(placeholder)),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(secrets, redact_span), ""), suffix)

    running_max_ends = _prefix_scan(secrets["end"], lambda acc, end: greatest(acc, end))
    redacted_text = bind(
        split(text, ""),
        lambda chars: bind(
            running_max_ends, lambda max_ends: replace_spans(chars, max_ends)
        ),
    )
    return when(size(secrets) > 0, redacted_text).otherwise(text)


def name_p_value(token: Column) -> Column:
    """Return the p-value for the null hypothesis that ``token`` is an ordinary identifier.

    Plain words, numbers and tokens that fail the randomness tests get 1. By Markov's inequality, at most
    ``1 / r`` of identifiers have a likelihood ratio (random versus identifier) of ``r`` or more.
    """
    passes_tests = when(
        _has_mixed_char_classes(token),
        randomness_p_value(token) > RANDOMNESS_TEST_ALPHA,
    )
    return when(
        passes_tests, least(lit(1.0), exp(-_log_likelihood_ratio(token)))
    ).otherwise(1.0)


def randomness_p_value(token: Column) -> Column:
    """Return the p-value for the null hypothesis that ``token`` is uniformly random over its alphabet.

    This is the Bonferroni-corrected minimum p-value across the tests, or null if no known alphabet matches.
    """

    def p_value_for_alphabet(alphabet: Column) -> Column:
        def run_tests(values: Column) -> Column:
            n = F.length(token).cast("double")
            k = F.length(alphabet).cast("double")
            p_values = [
                _char_uniformity_p_value(token, alphabet, n, k),
                _class_uniformity_p_value(token, alphabet, n, k),
                _runs_test_p_value(values, n),
                _serial_correlation_p_value(values, n, k),
            ]
            return least(lit(1.0), len(p_values) * least(*p_values))

        centred = transform(
            split(token, ""),
            lambda char: instr(alphabet, char) - (F.length(alphabet) + 1) / 2,
        )
        return when(alphabet.isNotNull(), bind(centred, run_tests))

    return bind(_detect_alphabet(token), p_value_for_alphabet)


def _detect_alphabet(token: Column) -> Column:
    return coalesce(
        *(
            when(token.rlike(f"^[{alphabet}]+$".replace("-_", "_-")), alphabet)
            for alphabet in ALPHABETS
        )
    )


def _log_likelihood_ratio(token: Column) -> Column:
    """Return the log-likelihood ratio of ``token`` being uniformly random over its alphabet versus an identifier."""
    letter_probs = [
        (1 - UNIFORM_LETTER_WEIGHT) * percent / sum(LETTER_FREQUENCY_PERCENTS)
        + UNIFORM_LETTER_WEIGHT / 26
        for percent in LETTER_FREQUENCY_PERCENTS
    ]
    emission_probs = [
        *letter_probs,
        *letter_probs,
        *(1 / len(chars) for chars in CHAR_CLASSES[2:] for _ in chars),
    ]
    emission_costs = lit([-math.log(prob) for prob in emission_probs])
    transition_costs = lit(
        [[-math.log(prob) for prob in row] for row in CLASS_TRANSITION_PROBS]
    )
    all_chars = "".join(CHAR_CLASSES)

    classes = translate(
        token,
        all_chars,
        "".join(str(i) * len(chars) for i, chars in enumerate(CHAR_CLASSES)),
    )
    states = F.left(
        concat(lit("3"), regexp_replace(classes, "(?<=1)1", "4")), F.length(token)
    )
    index_arrays = [
        split(digits, "").cast("array<int>") for digits in (states, classes)
    ]
    transitions = zip_with(
        *index_arrays, lambda state, next_class: transition_costs[state][next_class]
    )
    emissions = transform(
        split(token, ""), lambda char: emission_costs[instr(lit(all_chars), char) - 1]
    )
    return (
        _array_sum(transitions)
        + _array_sum(emissions)
        - F.length(token) * log(F.length(_detect_alphabet(token)))
    )


def _char_uniformity_p_value(
    token: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Return the p-value of Pearson's chi-squared test on the character counts.

    Most counts are 0 or 1, so the statistic is compared with a chi-squared distribution matched to its
    exact variance and skewness rather than the asymptotic distribution.
    """
    counts = transform(
        split(alphabet, ""), lambda char: n - F.length(replace(token, char))
    )
    statistic = k / n * _array_sum(transform(counts, lambda count: count * count)) - n
    variance = 2 * (k - 1) * (n - 1) / n
    degrees_of_freedom = 8 * variance**3 / (2 * variance * (2 * n + k - 6) / n) ** 2
    return bind(
        degrees_of_freedom,
        lambda dof: _chi_squared_tail(
            dof + (statistic - (k - 1)) * sqrt(2 * dof / variance), dof
        ),
    )


def _class_uniformity_p_value(
    token: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Run a chi-squared test on uppercase, lowercase and other counts, which has more power on short tokens."""
    class_patterns = array(*map(lit, ["[A-Z]", "[a-z]", "[^A-Za-z]"]))

    def chi_squared_term(pattern: Column) -> Column:
        expected = n * regexp_count(alphabet, pattern) / k
        return try_divide((regexp_count(token, pattern) - expected) ** 2, expected)

    non_null_terms = array_compact(transform(class_patterns, chi_squared_term))
    return bind(
        non_null_terms,
        lambda terms: _chi_squared_tail(_array_sum(terms), size(terms) - 1),
    )


def _runs_test_p_value(values: Column, n: Column) -> Column:
    """Return the runs test p-value. Random characters switch between alphabet halves with probability 1/2."""
    sign_changes = _array_sum(
        _map_adjacent_pairs(
            values, lambda left, right: (left * right < 0).cast("double")
        )
    )
    return 2 * _normal_tail(
        greatest(F.abs(sign_changes - (n - 1) / 2) - 0.5, lit(0.0)) / sqrt((n - 1) / 4)
    )


def _serial_correlation_p_value(values: Column, n: Column, k: Column) -> Column:
    """Return the p-value of a lag-1 serial correlation test on the character values."""
    product_sum = _array_sum(
        _map_adjacent_pairs(values, lambda left, right: left * right)
    )
    return 2 * _normal_tail(F.abs(product_sum) / ((k * k - 1) / 12 * sqrt(n - 1)))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube-root transformation."""
    return _normal_tail(
        (cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / sqrt(2 / (9 * dof))
    )


def _normal_tail(z: Column) -> Column:
    """Approximate the normal upper tail (Börjesson and Sundberg), with under 0.3% relative error in the far tail."""

    def tail_probability(x: Column) -> Column:
        upper = (
            exp(-x * x / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        )
        return when(x >= 0, upper).otherwise(1 - upper)

    return bind(z, tail_probability)


def _find_secret_spans(
    text: Column, thresholds: Mapping[int, float], whole_assignments: bool
) -> Column:
    bucket_thresholds = array(
        *(
            lit(thresholds.get(bucket, -1.0))
            for bucket in range(max(thresholds, default=0) + 1)
        )
    )

    def is_random(token: Column) -> Column:
        threshold = coalesce(get(bucket_thresholds, _length_bucket(token)), lit(-1.0))
        return name_p_value(token) <= threshold

    def is_random_across_slashes(token: Column) -> Column:
        max_segment_llr = array_max(
            transform(regexp_extract_all(token, lit(SEGMENT), 0), _log_likelihood_ratio)
        )
        is_path = coalesce(
            max_segment_llr - _log_likelihood_ratio(token)
            > PATH_LOG_LIKELIHOOD_THRESHOLD,
            lit(False),
        )
        return when(token.contains("/") & ~is_path, is_random(token)).otherwise(False)

    def is_long_enough(match: Column) -> Column:
        value = (
            regexp_extract(match, ASSIGNMENT_PATTERN, 2) if whole_assignments else match
        )
        return F.length(value) >= MIN_ASSIGNED_VALUE_LENGTH

    def unpack_spans(packed_spans: Column, kind: int) -> Column:
        def unpack_span(packed: Column) -> Column:
            start = shiftright(packed, 32).cast("int")
            end = (packed % 2**32).cast("int")
            return struct(
                start.alias("start"), lit(kind).alias("kind"), end.alias("end")
            )

        return transform(packed_spans, unpack_span)

    def combine_spans(span_arrays: Column) -> Column:
        regex_spans = [span_arrays[kind] for kind in range(3)]
        spans_by_kind = [
            *regex_spans,
            array_except(span_arrays[3], concat(*regex_spans)),
        ]
        sorted_spans = sort_array(
            concat(
                *(unpack_spans(spans, kind) for kind, spans in enumerate(spans_by_kind))
            )
        )
        kind_names = array(*map(lit, SECRET_KINDS))
        return transform(
            sorted_spans,
            lambda span: struct(
                kind_names[span.kind].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )

    random_spans = concat(
        _find_match_spans(text, TOKEN, 0, is_random_across_slashes),
        _find_match_spans(text, SEGMENT, 0, is_random),
    )
    span_arrays = array(
        _find_match_spans(
            text, ASSIGNMENT_PATTERN, 0 if whole_assignments else 2, is_long_enough
        ),
        _find_match_spans(text, ACCESS_KEY),
        _find_match_spans(text, HEX_RUN),
        when(text.rlike(TOKEN), _drop_nested_spans(random_spans)).otherwise(
            array().cast("array<long>")
        ),
    )
    return bind(span_arrays, combine_spans)


def _drop_nested_spans(packed_spans: Column) -> Column:
    """Drop spans contained in another span. Expects the packed format of ``_find_match_spans``."""

    def keep_outermost(sorted_spans: Column) -> Column:
        ends = transform(sorted_spans, lambda span: (span % 2**32).cast("int"))
        return bind(
            _prefix_scan(ends, lambda acc, end: greatest(acc, end)),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span % 2**32 > max_ends[i]
            ),
        )

    def invert_end_bits(spans: Column) -> Column:
        return transform(spans, lambda span: span.bitwiseXOR(2**32 - 1))

    return bind(
        invert_end_bits(sort_array(invert_end_bits(packed_spans))), keep_outermost
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int = 0,
    predicate: Callable[[Column], Column] = lambda value: lit(True),
) -> Column:
    """Return the span of each matched ``group`` that satisfies ``predicate``, packed as ``start * 2**32 + end``.

    The group must end where the match ends. No built-in function returns the offsets of all matches, so they
    are computed as a cumulative sum of the lengths of the matches and the gaps between them.
    """

    def compute_spans(values: Column, accepted_indices: Column) -> Column:
        def pack_span(ends: Column, i: Column) -> Column:
            end = ends[i + 1].cast("long")
            return (end - F.length(values[i])) * 2**32 + end

        matches = regexp_extract_all(text, lit(pattern), 0) if group else values
        lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        end_offsets = _prefix_scan(
            array_compact(lengths), lambda acc, length: acc + length
        )
        spans = bind(
            end_offsets,
            lambda ends: transform(accepted_indices, lambda i: pack_span(ends, i)),
        )
        return when(size(accepted_indices) > 0, spans).otherwise(
            array().cast("array<long>")
        )

    def find_accepted_spans(values: Column) -> Column:
        accepted_indices = array_compact(
            transform(values, lambda value, i: when(predicate(value), i))
        )
        return bind(accepted_indices, lambda indices: compute_spans(values, indices))

    return bind(regexp_extract_all(text, lit(pattern), group), find_accepted_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array under ``combine``, including the initial zero.

    Appending to an array copies it, so the scan runs in chunks that are then concatenated.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        scanned = bind(
            scan(totals, lit(0)),
            lambda prefixes: transform(
                chunks,
                lambda chunk, i: F.slice(scan(chunk, prefixes[i]), 2, SCAN_CHUNK_SIZE),
            ),
        )
        return array_prepend(flatten(scanned), 0)

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(SCAN_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, SCAN_CHUNK_SIZE))

    return bind(bind(values, split_into_chunks), scan_chunks)


def _has_mixed_char_classes(token: Column) -> Column:
    """Check for at least two of digits, uppercase and lowercase. Other tokens are treated as words or numbers."""
    return (
        sum(token.rlike(pattern).cast("int") for pattern in ("[0-9]", "[A-Z]", "[a-z]"))
        >= 2
    )


def _length_bucket(token: Column) -> Column:
    """Return the token's length bucket on a log scale, with two buckets per doubling."""
    return floor(2 * log2(F.length(token))).cast("int")


def _grid_threshold(step: int) -> float:
    return 10 ** (-step / GRID_STEPS_PER_DECADE)


def _map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = size(values) - 1
    return zip_with(F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), func)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
