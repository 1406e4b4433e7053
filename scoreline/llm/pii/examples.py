"""Synthetic sentences with labelled PII spans, for training when no annotated data is available."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.constants import constant_array
from scoreline.llm.pii.candidates import luhn_remainder

# Each wildcard in a format is replaced by a random character from its set. A trailing ! becomes a valid Luhn check
# digit, and a trailing ? an invalid one.
WILDCARDS = {
    "#": string.digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "~": string.ascii_lowercase,
}

# Formats that are PII in any context, unless a prefix identifies them as something else.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~~(at)~~~~~.de",
        "~~~~## at ~~~~~ dot org",
        "~~~~~~ @ ~~~~.net",
        "~~~~{at}~~~~.~~~~.edu",
        "~~~~ AT ~~~~~~ DOT co DOT uk",
        "~~~~~~@~~~~~[.]com",
        "~~~[at]~~~~~[dot]~~",
    ),
    "ip": (
        "2001:db8:^^^^:^^^^:^^^:^^^^:^^^^:^^^^",
        "2001:db8::^^^^:^^",
        "fe80::^^^^:^^ff:fe^^:^^^^",
        "2a0#:^^^::#",
        "1##[.]%#[.]#[.]1##",
        "%#.1##.%#[.]%#",
        "%#.1##.%#.1##",
        "1##.1##.1##.1##",
        "%#.%#.%#.%#",
        "1##.%#.#.%#",
    ),
    "card": (
        "4##############!",
        "51#############!",
        "37############!",
        "4### #### #### ###!",
        "53##-####-####-###!",
        "4###.####.####.###!",
        "55##/####/####/###!",
        "34## ###### ####!",
        "6011 #### #### ###!",
    ),
    "phone": (
        "(%##) %##-####",
        "(%##)%##-####",
        "%##-%##-####",
        "%##.%##.####",
        "%## %## ####",
        "+1 (%##) %##-####",
        "+1-%##-%##-####",
        "1-8##-%##-####",
        "+%# %# #### ####",
        "+%# (0)%## #######",
        "+%##########",
        "0%## #######",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "0%##/#######",
        "(0%#) #### ####",
        "00%# %## #######",
    ),
}

# Formats that are PII only when a prefix identifies them as such.
AMBIGUOUS_FORMATS = {
    "email": ("~~~~~ at ~~~~~~.com", "~~~ at ~~~~.org"),
    "card": ("4### #### #### ###?", "52#############?"),
    "phone": ("%#########", "0%#########", "%##-####", "%## ### ###", "%### ####"),
}

HARD_NEGATIVE_FORMATS = (
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "20##-1#-0% 1#:##:##",
    "19##-20##",
    "19## 19## 20##",
    "1#:##:##",
    "%:##:##",
    "^^:^^:^^:^^:^^:^^",
    "add::face",
    "::",
    "a::b",
    "%.###.###",
    "%# ### ###",
    "%###.##",
    "%#.######",
    "0.########",
    "%#.#### %#.####",
    "978-#-###-#####-#",
    "978##########",
    "1############",
    "%######",
    "%#######",
    "1#.#.%####.###",
    "%##.3##.%##.9##",
    "%# %# %# %# %#",
    "%## %## %## %##",
    "%####-####",
    "1##############?",
    "9### #### #### ###?",
    "%### %### %###",
    "^^^^^#########~^^^^",
    "~~-####-####-##",
    "~~~~ at ~~~~.~~~~~",
    "~~~~~ at %.##",
    "%# @ %.##",
    "~~~~ at ~~~ dot ~~~~~~",
    "%##-%##",
    "(19##) %##-%##",
)

NEUTRAL_PREFIXES = (
    "",
    "~~~~ ~~ ~~~~~~ ",
    "~~~~~~.\n",
    "~~~ ~~~~, ",
    "~~~~~: ",
    "~~~~ (",
    "~~~~~ ~~~~~. ",
)
NON_PII_PREFIXES = (
    "Order ",
    "Invoice no. ",
    "ISBN ",
    "version ",
    "Ref: ",
    "serial number ",
    "tracking id ",
    "total $",
)
PII_PREFIXES = {
    "email": ("Email: ", "write to ", "Kontakt: ", "correo "),
    "ip": ("IP ", "from host ", "client address: ", "inet6 "),
    "card": ("Card number: ", "my Visa is ", "Kreditkarte ", "tarjeta "),
    "phone": (
        "Tel. ",
        "call me on ",
        "Phone: ",
        "Fax ",
        "mobile number is ",
        "Teléfono: ",
    ),
}
SUFFIXES = ("", " ~~~~ ~~~", ". ~~~~", ", ~~~", "\n~~~~~", ") ~~")


def _fill_random_format(formats: Sequence[str], salt: str) -> Column:
    """Pick a pseudorandom format for each ``id`` and fill in its wildcards."""

    def random_index(choices: Column, count: Column, *extra_salts: Column) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt), choices, *extra_salts), count).cast(
            "int"
        )

    wildcards = F.map_from_arrays(
        F.lit(list(WILDCARDS)), F.lit(list(WILDCARDS.values()))
    )

    def fill_wildcard(char: Column, index: Column) -> Column:
        choices = F.coalesce(F.try_element_at(wildcards, char), char)
        return F.substr(
            choices,
            random_index(choices, F.greatest(F.length(choices), F.lit(1)), index) + 1,
            F.lit(1),
        )

    choices = constant_array(formats, "string")
    return F.array_join(
        F.transform(
            F.split(choices[random_index(choices, F.size(choices))], ""), fill_wildcard
        ),
        "",
    )


def _with_check_digit(value: Column) -> Column:
    complement = 10 - luhn_remainder(
        F.concat(F.regexp_replace(value, "[^0-9]", ""), F.lit("0"))
    )
    digit = (complement + value.endswith("?").cast("int")) % 10
    return F.regexp_replace(value, F.lit("[!?]$"), digit.cast("string"))


def generate_synthetic_examples(spark: SparkSession, per_format: int = 40) -> DataFrame:
    """Generate about ``per_format`` sentences per format and prefix group, as ``text`` with labelled ``spans``."""
    specs = [
        (kind, formats, NEUTRAL_PREFIXES + PII_PREFIXES[kind])
        for kind, formats in UNAMBIGUOUS_FORMATS.items()
    ]
    specs += [
        (kind, formats, PII_PREFIXES[kind])
        for kind, formats in AMBIGUOUS_FORMATS.items()
    ]
    specs += [
        (
            None,
            sum(AMBIGUOUS_FORMATS.values(), HARD_NEGATIVE_FORMATS),
            NEUTRAL_PREFIXES * 2 + NON_PII_PREFIXES,
        )
    ]
    specs += [
        (
            None,
            [fmt for fmt in UNAMBIGUOUS_FORMATS["phone"] if fmt[0] not in "+("],
            NON_PII_PREFIXES,
        )
    ]
    example_dfs = (
        spark.range(per_format * len(formats), numPartitions=1).select(
            F.lit(kind).cast("string").alias("kind"),
            _fill_random_format(prefixes, "lead").alias("lead"),
            _fill_random_format(formats, "value").alias("value"),
            _fill_random_format(SUFFIXES, "trail").alias("trail"),
        )
        for kind, formats, prefixes in specs
    )
    span = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead) + length(value))"
    return reduce(DataFrame.union, example_dfs).select(
        F.concat("lead", _with_check_digit(F.col("value")), "trail").alias("text"),
        F.expr(f"IF(kind IS NULL, array(), array({span})) AS spans"),
    )
