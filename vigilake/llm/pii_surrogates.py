"""Synthetic annotated sentences for training a PII detector without using real personal data.

Each sentence contains two values, sampled from PII formats and non-PII lookalikes (hard negatives).
"""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm.corpus import draw
from vigilake.llm.expressions import let
from vigilake.llm.pii_candidates import extract_digits, luhn_remainder

# The alphabet for each format placeholder. "!" is the Luhn check digit of a card number.
_PLACEHOLDERS = {
    "#": string.digits,
    "^": "23456789",
    "%": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "&": string.ascii_uppercase,
}
_PHONE_CUES = (
    "phone ",
    "Tel: ",
    "call me on ",
    "mobile ",
    "Telefon ",
    "fax ",
    "teléfono ",
)
_CARD_CUES = ("card ", "Visa ", "credit card number: ", "carte ", "tarjeta ")
_NATIONAL_ID_CUES = ("SSN ", "SSN: ", "social security number ", "taxpayer no. ")
_EMAIL_CUES = ("email ", "contact: ", "write to ", "reach me via ")
_COMMERCE_CUES = (
    "order ",
    "invoice no. ",
    "serial ",
    "tracking number ",
    "SKU: ",
    "ref ",
    "total ",
)

# Each template is (kind or None for non-PII, cues that may precede the value, formats).
_UNAMBIGUOUS_TEMPLATES = (
    (
        "phone",
        _PHONE_CUES,
        ("(^##) ^##-####", "^##-^##-####", "^##.^##.####", "^## ^## ####"),
    ),
    (
        "phone",
        _PHONE_CUES,
        ("0^ ## ## ## ##", "0^# ########", "0^### ######", "(0^#) #### ####"),
    ),
    ("phone", _PHONE_CUES, ("+1 (^##) ^##-####", "+4# ## ########", "1-^##-^##-####")),
    (
        "card",
        _CARD_CUES,
        ("4##############!", "5### #### #### ###!", "4###.####.####.###!"),
    ),
    ("card", _CARD_CUES, ("4###-####-####-###!", "37## ###### ####!")),
    ("national_id", _NATIONAL_ID_CUES, ("###-##-####", "^##-##-####")),
    (
        "bank_account",
        ("IBAN ",),
        ("DE## #### #### #### #### ##", "GB##&&&&##############"),
    ),
    (
        "bank_account",
        ("IBAN: ",),
        ("FR## #### #### #### #### #### ###", "NL##&&&&##########"),
    ),
    (
        "ip",
        ("from ",),
        ("2%%%:%%%:%%%%:%:%%%%:%%%%:%%%:%%%%", "2%%%:%%%::%%:%", "fe80::%%%%"),
    ),
    (
        "email",
        _EMAIL_CUES,
        ("????? [at] ?????? [dot] com", "???.????(at)?????.de", "??[at]???.org"),
    ),
    (
        "email",
        _EMAIL_CUES,
        ("???? at ????? dot org", "???.## AT ????# DOT ?????? DOT com"),
    ),
    (
        "email",
        _EMAIL_CUES,
        ("?????? @ ?????.net", "????@?????[dot]com", "??? (at) ???? (dot) ??"),
    ),
    (
        None,
        _COMMERCE_CUES,
        ("^#########", "0^#########", "#########", "#######", "############"),
    ),
    (
        None,
        _COMMERCE_CUES,
        ("1###############", "4###############", "9### #### #### ####"),
    ),
    (
        None,
        _COMMERCE_CUES,
        ("###-#######-#######", "#####-####", "##-######", "&&-###-###-####"),
    ),
    (None, ("ISBN ",), ("978-#-##-######-#", "978##########", "#-###-#####-#")),
    (
        None,
        ("on ",),
        ("20##-0#-1#", "1#.0#.20##", "0#/1#/19##", "19##-20##", "20##0#1#"),
    ),
    (
        None,
        ("at ",),
        ("1#:3#:0#", "20##-0#-1# 1#:3#:0#", "#:##:##", "%%:%%:%%:%%:%%:%%"),
    ),
    (None, ("$", "price "), ("^ ### ###", "^##.###.###", "^## ### ###", "^####.##")),
    (None, ("version ", "build "), ("1#.#.^###.###", "#.##.####", "^.########")),
    (
        None,
        ("page ",),
        ("1##-^###", "## ## ## ##", "19## 19## 20## 20##", "# ## ### ## ####"),
    ),
    (
        None,
        ("a ",),
        ("look at ??????.com", "?????? at ???.?????.org", "???? at ??? dot ??????"),
    ),
    (None, ("a ",), ("??? at ????.?????", "????? @ #.##", "&&##&&&&&&&&&&&&")),
)
# Ambiguous formats whose kind depends on the preceding cue.
_CONTEXT_DEPENDENT_TEMPLATES = (
    (
        "phone",
        _PHONE_CUES,
        ("^#########", "0^#########", "^##-####", "^## ### ###", "0^##/######"),
    ),
    ("card", _CARD_CUES, ("4### #### #### ####", "5###############")),
    ("national_id", _NATIONAL_ID_CUES, ("### ## ####", "#########")),
    (None, _COMMERCE_CUES, ("^##-^##-####", "###-##-####", "4### #### #### ####")),
)
_FILLERS = (
    " ",
    " ",
    " and then ",
    ". It was ",
    ", as noted before, ",
    "\n",
    " (see below) ",
)


def generate_synthetic_documents(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` with ground-truth spans `pii` (`kind`, `start`, `end`)."""
    docs = spark.range(count).select(
        draw("id", F.lit(seed)).alias("id"),
        F.lit("").alias("text"),
        F.array().alias("pii"),
    )
    for slot in range(2):
        value = F.col("value")
        prefix = F.concat(
            "text", _random_choice(F.lit(list(_FILLERS)), slot, "filler"), value["cue"]
        )
        span = F.struct(
            value["kind"].alias("kind"),
            F.length(prefix).alias("start"),
            (F.length(prefix) + F.length(value["text"])).alias("end"),
        )
        docs = docs.withColumn("value", _generate_value(slot)).select(
            "id",
            F.concat(prefix, value["text"]).alias("text"),
            F.array_append("pii", span).alias("pii"),
        )
    return docs.select(
        F.concat("text", _random_choice(F.lit(list(_FILLERS)), "end")).alias("text"),
        F.filter("pii", lambda span: span["kind"].isNotNull()).alias("pii"),
    )


def _generate_value(slot: int) -> Column:
    """Generate a synthetic value as a struct of `kind`, `text` and the preceding `cue`."""
    optional_cue_templates = [
        (kind, (*cues, "", "", ""), formats)
        for kind, cues, formats in _UNAMBIGUOUS_TEMPLATES
    ]
    templates = [*optional_cue_templates, *_CONTEXT_DEPENDENT_TEMPLATES]
    entries = [
        [fmt, kind, *cues] for kind, cues, formats in templates for fmt in formats
    ]
    alphabets = F.create_map(
        *(F.lit(part) for pair in _PLACEHOLDERS.items() for part in pair)
    )

    def fill_placeholder(char: Column, position: Column) -> Column:
        return _random_choice(
            F.split(F.coalesce(alphabets[char], char), ""), slot, position
        )

    def render_value(entry: Column) -> Column:
        text = F.array_join(F.transform(F.split(entry[0], ""), fill_placeholder), "")
        check_digit = (
            10 - luhn_remainder(F.concat(extract_digits(text), F.lit("0")))
        ) % 10
        return F.struct(
            entry[1].alias("kind"),
            F.replace(text, F.lit("!"), check_digit.cast("string")).alias("text"),
            _random_choice(F.slice(entry, 3, F.size(entry)), slot, "cue").alias("cue"),
        )

    return let(
        _random_choice(
            F.from_json(F.lit(json.dumps(entries)), "array<array<string>>"), slot
        ),
        render_value,
    )


def _random_choice(options: Column, *salts: Column | int | str) -> Column:
    return options[draw("id", *map(F.lit, salts)) % F.size(options)]
