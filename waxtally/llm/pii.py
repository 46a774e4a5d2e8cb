"""Detect and mask personal data (PII) using only Spark SQL expressions, without a shuffle.

A recogniser's regex finds candidate spans, its validator (Luhn, mod 97, range check) confirms them, and context words
raise or lower their score. Ambiguous formats start below the threshold and need a supporting context word.
Every pattern runs in linear time and constant stack space, even on very long runs of letters or digits.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    format_string,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from waxtally.llm.expressions import let, empty_if_null, prefix_scan

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, score: double>>"
SCORE_THRESHOLD = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.15
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
    "sku",
)


class Recogniser(NamedTuple):
    """Detection rule for one kind of PII. `clue` is a cheap prefilter regex that matches any text containing it."""

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting_words: tuple[str, ...]
    clue: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Return whether the digits end in a valid Luhn check digit."""

    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(_extract_digits(match)), ""), luhn_value),
            lit(0),
            _add,
        )
        % 10
        == 0
    )


def passes_mod_97(match: Column) -> Column:
    """Check ISO 7064 mod 97: move the first four characters to the end, map A-Z to 10-35, and expect remainder 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_valid_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _add(left: Column, right: Column) -> Column:
    return left + right


def _digit_run_pattern(min_digits: int, max_digits: int) -> str:
    """Build a regex for a full run of `min_digits` to `max_digits` digits, separated by at most one space or hyphen."""
    return rf"[0-9](?<![0-9]{{2}})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){{{min_digits - 1},{max_digits - 1}}}+(?![ -]?[0-9])"


def _iban_pattern() -> str:
    """Build a regex for an IBAN of the correct length for its country, either unspaced or in groups of four."""
    alternatives = []
    for length, countries in IBAN_LENGTHS.items():
        groups, remainder = divmod(length - 4, 4)
        tail = f" ?[A-Z0-9]{{{remainder}}}" if remainder else ""
        alternatives.append(
            f"(?<={countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{tail}"
        )
    return f"[A-Z]{{2}}(?=[0-9])(?<![A-Za-z0-9]{{3}})(?:{'|'.join(alternatives)})(?![A-Za-z0-9])"


# Country codes by IBAN length, for the countries that issue the most IBANs.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR EG UA",
    31: "MT",
}
CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
ACCOUNT_WORDS = ("iban", "account", "bank", "konto", "compte", "cuenta")
PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# Recognisers that score at or above the threshold regardless of context.
CONTEXT_FREE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.85,
        ("email", "mail", "contact", "courriel", "correo"),
        clue="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.65,
        ("ip", "host", "server", "client"),
    ),
    Recogniser("card", _digit_run_pattern(16, 19), passes_luhn, 0.7, CARD_WORDS),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
        0.65,
        PHONE_WORDS,
    ),
)
RECOGNISERS = (
    *CONTEXT_FREE_RECOGNISERS,
    Recogniser("iban", _iban_pattern(), passes_mod_97, 0.6, ACCOUNT_WORDS),
    # A number adjacent to other digits, such as an expiry date, fails as a full run, so match its usual format instead.
    Recogniser(
        "embedded_card",
        r"[45](?<![0-9A-Za-z].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])"
        r"(?:(?=[ -][0-9])|(?<=[0-9][ -][0-9]{16}|[0-9][ -][0-9 -]{19}))",
        passes_luhn,
        0.55,
        CARD_WORDS,
    ),
    Recogniser(
        "embedded_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])(?=(?:[ ().-]*+[0-9]){3})",
        lambda match: lit(True),
        0.55,
        PHONE_WORDS,
    ),
    Recogniser("short_card", _digit_run_pattern(13, 15), passes_luhn, 0.3, CARD_WORDS),
    Recogniser(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        0.3,
        ("ssn", "social security", "taxpayer"),
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![0-9A-Za-z+(].)(?<![0-9)][ .-].)[0-9]{1,4}+\)?(?:[ .-][0-9]{2,8}+){1,4}+(?![ .-]?[0-9])",
        lambda match: F.length(_extract_digits(match)).between(10, 11)
        & ~match.rlike(r"^[0-9]+(\.[0-9]+){3}$"),
        0.3,
        PHONE_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Add a `spans` column with the `start`, `end`, `kind` and `score` of each PII match in the full `text`.

    Offsets are zero-based code points with exclusive ends. Spans are ordered by recogniser, then by start; only spans
    of different kinds can overlap. Null or empty text has no spans. Rows are processed independently, so duplicates
    are kept and empty input stays empty. An existing `spans` column is replaced; other columns are preserved.
    """
    text = empty_if_null("text")
    prefilters = list(dict.fromkeys(recogniser.clue for recogniser in recognisers))

    def detect_spans(prefilter_hits: Column) -> Column:
        span_arrays = (
            when(
                prefilter_hits[prefilters.index(r.clue)], _find_validated_spans(text, r)
            )
            for r in recognisers
        )
        all_spans = flatten(
            F.filter(array(*span_arrays), lambda spans: spans.isNotNull())
        )
        return F.filter(all_spans, lambda span: span["score"] >= threshold)

    return docs.withColumn(
        "spans",
        let(array(*(text.rlike(pattern) for pattern in prefilters)), detect_spans).cast(
            SPANS_SCHEMA
        ),
    )


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Run `find_personal_data` and replace each span in `text` with a tag such as `<EMAIL>`.

    Overlapping spans are merged under the first span's tag. Text that is null or has no spans is unchanged.
    """
    sorted_spans = sort_array("spans")
    masked = let(
        encode("text", "UTF-32"),
        lambda utf32: let(sorted_spans, lambda spans: _mask_spans(utf32, spans)),
    )
    spans_df = find_personal_data(docs, recognisers, threshold)
    return spans_df.withColumn(
        "text", when(size("spans") > 0, masked).otherwise(col("text"))
    )


def _find_validated_spans(text: Column, recogniser: Recogniser) -> Column:
    """Return an array with one span per match (null where validation fails), or null if nothing matches."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context = concat_ws(
                " ",
                F.right(gaps[i], lit(CONTEXT_CHARS)),
                F.left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )
            fields = {
                "start": end - F.length(matches[i]),
                "end": end,
                "kind": lit(recogniser.kind),
                "score": _score_with_context(context, recogniser),
            }
            return when(
                recogniser.confirms(matches[i]),
                struct(*(v.alias(name) for name, v in fields.items())),
            )

        offset_deltas = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(prefix_scan(offset_deltas, _add), build_span)

    def locate_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, recogniser.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return let(regexp_extract_all(text, lit(recogniser.pattern), 0), locate_if_matched)


def _score_with_context(context: Column, recogniser: Recogniser) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
        ).cast("int")

    score = (
        recogniser.score
        + SUPPORT * contains_any(recogniser.supporting_words)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(score, lit(1.0)), 2)


def _mask_spans(utf32: Column, spans: Column) -> Column:
    """Replace the sorted spans with tags. UTF-32 is fixed width, so slicing does not scan the preceding text."""

    def slice_text(start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        with_bom = concat(
            lit(BOM_UTF32_BE), substring(utf32, 4 * start + 1, 4 * (end - start))
        )
        return decode(with_bom, "UTF-32")

    def build_masked_text(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            tag = format_string("<%s>", upper(span["kind"]))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), tag),
            )

        suffix = slice_text(element_at(max_ends, -1), (F.length(utf32) / 4).cast("int"))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(
        prefix_scan(concat(array(lit(0)), spans["end"]), greatest), build_masked_text
    )
