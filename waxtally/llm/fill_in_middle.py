"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022) in pure Spark SQL.

`regexp_count` counts the units in each text, and a hash of the document ID selects two split points a <= b. A per-row
regex, `(unit{a}+)(unit{b-a}+)(.*+)`, then captures the prefix, middle and suffix in one match, and the replacement
reorders them. Possessive quantifiers keep no backtracking state, so matching takes linear time and constant stack.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    conv,
    format_string,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    when,
)

from waxtally.llm.expressions import empty_if_null

# A unit pattern must match a non-empty span wherever the previous match ended, so that units cover the entire text.
CODE_POINTS = "."
WORDS = r"(?>\s*+\S++\s*+|\s++)"
LINES = r"(?>[^\n]*+\n|[^\n]++)"

PREFIX, MIDDLE, SUFFIX = range(3)
PLAIN_FORM = "plain"
SEGMENT_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Spark materialises every match that it counts, so most units are counted in blocks of this size.
UNITS_PER_BLOCK = 64


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: the split unit, the FIM rate, the suffix-first share of FIM documents, and the sentinel tokens.

    `sentinels` precede the prefix, middle and suffix, respectively.
    """

    unit: str = CODE_POINTS
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 1

    def __post_init__(self):
        # A self-overlapping sentinel could match early, starting at the end of the preceding segment.
        self_overlaps = any(
            token[:size] == token[-size:]
            for token in self.sentinels
            for size in range(1, len(token))
        )
        if self_overlaps or any(
            token in other for token, other in permutations(self.sentinels, 2)
        ):
            raise ValueError("No sentinel may hold another, or end as it begins")


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add each document's `n_units`, `form` ('psm', 'spm' or 'plain'), `prefix_units`, `middle_units` and `output`.

    Split points and form depend only on `doc_id`, the seed and the full `text`, so duplicate rows get the same result
    and no shuffle is needed. Equal split points produce an empty middle. A document stays plain, with null segment
    sizes, if it is not sampled, has empty or null text, contains a sentinel, or has a null ID. Null text produces an
    empty output, and an empty DataFrame stays empty. Existing columns with the same names are overwritten; all others
    are preserved.
    """
    text = empty_if_null("text")
    n_units = col("n_units")
    digest = sha2(concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256)
    hash_a, hash_b, sample_hash, order_hash = (
        conv(digest.substr(8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    )
    has_sentinel = array_contains(array(*map(text.contains, config.sentinels)), True)
    should_split = (text != "") & ~has_sentinel & (sample_hash % 100 < config.percent)
    form = when(
        should_split,
        when(order_hash % 100 < config.suffix_first_percent, "spm").otherwise("psm"),
    ).otherwise(PLAIN_FORM)

    split_points = hash_a % (n_units + 1), hash_b % (n_units + 1)
    sizes = {
        "prefix_units": least(*split_points),
        "middle_units": F.abs(split_points[0] - split_points[1]),
    }
    pattern = format_string(
        r"(?s)\A((?:%1$s){%2$d}+)((?:%1$s){%3$d}+)(.*+)", lit(config.unit), *sizes
    )
    replacement = _select_by_form(
        {
            name: "".join(
                re.sub(r"[\\$0-9]", r"\\\g<0>", config.sentinels[part]) + f"${part + 1}"
                for part in order
            )
            for name, order in SEGMENT_ORDERS.items()
        }
    )
    is_plain = col("form") == PLAIN_FORM
    return (
        docs.withColumns({"n_units": count_units(text, config.unit), "form": form})
        .withColumns({name: when(~is_plain, size) for name, size in sizes.items()})
        .withColumn(
            "output",
            when(is_plain, text).otherwise(regexp_replace(text, pattern, replacement)),
        )
    )


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the exact original text using only the `output` and `form` columns."""
    patterns, replacements = {}, {}
    for name, order in SEGMENT_ORDERS.items():
        first, second, third = (re.escape(config.sentinels[part]) for part in order)
        patterns[name] = rf"(?s)\A{first}(.*?){second}(.*?){third}(.*+)"
        replacements[name] = "".join(
            f"${order.index(part) + 1}" for part in (PREFIX, MIDDLE, SUFFIX)
        )
    restored = regexp_replace(
        "output", _select_by_form(patterns), _select_by_form(replacements)
    )
    return when(col("form") == PLAIN_FORM, col("output")).otherwise(restored)


def count_units(text: Column, unit_pattern: str) -> Column:
    """Count the units in a text by counting full blocks first, then the remaining units."""
    block_pattern = rf"(?s)\G(?:{unit_pattern}){{{UNITS_PER_BLOCK}}}+"
    remainder = regexp_count(
        regexp_replace(text, block_pattern, ""), lit(f"(?s){unit_pattern}")
    )
    return (
        regexp_count(text, lit(block_pattern)).cast("bigint") * UNITS_PER_BLOCK
        + remainder
    )


def _select_by_form(choices: dict[str, str]) -> Column:
    return coalesce(
        *(when(col("form") == name, choice) for name, choice in choices.items())
    )
