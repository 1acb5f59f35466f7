"""Generate synthetic training examples for the personal-data (PII) model when a corpus has no labelled spans.

Each example embeds a synthetic PII or non-PII value between words from the corpus, often after a
context phrase. Formats use these placeholders: ``#`` is any digit, ``!`` a non-zero digit, ``%`` an integer
from 0 to 255, ``^`` an uppercase letter, ``&`` a hexadecimal digit, ``*`` a word, a trailing ``=`` a valid
Luhn check digit and a trailing ``~`` an invalid one. A third of the values are directly adjacent to a
second value from the same template or to a non-PII number.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    explode,
    expr,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    xxhash64,
)

from dimkeeper.frames import checkpoint
from dimkeeper.llm.personal_data import luhn_remainder
from dimkeeper.llm.spans import let
from dimkeeper.llm.tables import sample_texts

# Each template is (kind, context phrases that may precede the value, value formats). Kind is None for non-PII.
# The empty phrase is included only where the format is recognisable without context.
TEMPLATES = [
    (
        "email",
        ["", "mail ", "contact: ", "write to "],
        ["*@*.com", "*.*#@*.example.org", "*_*@*.de", "*+*@mail.*.fr"],
    ),
    (
        "email",
        ["", "e-mail: ", "contact "],
        ["* [at] * [dot] com", "*(at)*(dot)org", "*.* [at] *.net", "* @ *.com"],
    ),
    (
        "ip",
        ["", "ip ", "login from ", "client: "],
        ["%.%.%.%", "2001:db8:&&&&::&&&:&&&&", "fe80::&&&&:&&&:&&&&:&&&&"],
    ),
    (
        "card",
        ["", "card ", "visa: "],
        ["4##############=", "5### #### #### ###=", "4###-####-####-###="],
    ),
    (
        "card",
        ["", "amex ", "tarjeta "],
        ["37## ###### ####=", "34############=", "6###.####.####.###="],
    ),
    (
        "card",
        ["card number ", "Kreditkarte: ", "carte "],
        ["4###############", "5### #### #### ####"],
    ),
    (
        "phone",
        ["", "call ", "tel: "],
        ["+! (###) ###-####", "(!##) ###-####", "!##-###-####", "!##.###.####"],
    ),
    (
        "phone",
        ["", "mobile ", "Telefon "],
        ["+!# ## ########", "0! ## ## ## ##", "0!##/#######", "+!#/###/######"],
    ),
    (
        "phone",
        ["phone: ", "call me at ", "fax ", "tel. "],
        ["!#########", "!##-####", "!## ### ###", "0!########"],
    ),
    ("id", ["", "ssn ", "social security number "], ["!##-##-####"]),
    (
        "id",
        ["", "IBAN ", "account: "],
        ["^^## #### #### #### #### ##", "^^" + "#" * 20, "GB## ^^^^ #### #### ##"],
    ),
    (
        "id",
        ["passport ", "ssn: ", "tax id ", "account number "],
        ["^########", "!########", "!## ## ####"],
    ),
    (
        None,
        ["", "on ", "date: "],
        ["20##-0!-1#", "1#.0!.19##", "0!/2#/20##", "19##-20##", "20##-0!-2# 1#:3#:0#"],
    ),
    (
        None,
        ["", "order ", "invoice #", "ref. "],
        ["!#######", "!#########", "####-######", "INV-20##-#####"],
    ),
    (
        None,
        ["", "tracking ", "serial no. "],
        ["!" + "#" * 11, "!" + "#" * 15, "!" + "#" * 17, "!##-#######-#######"],
    ),
    (None, ["", "order "], [first_digit + "#" * 14 + "~" for first_digit in "3456"]),
    (
        None,
        ["", "sku ", "checksum "],
        ["^^#######", "#^##^^#^###^#^##", "##^#^^###^" * 4],
    ),
    (None, ["", "ISBN "], ["978-#-###-#####-#", "979##########", "#-###-#####-#"]),
    (None, ["version ", "release ", "section ", "v"], ["!.#.#.#", "!.#.##.###"]),
    (
        None,
        ["", "version ", "build "],
        ["!.##.#", "!#.#.####.###", "1#:3#:5#", "!##.9##.###.###"],
    ),
    (
        None,
        ["", "total ", "price: ", "$"],
        ["! ### ###", "!.###.###", "!######.##", "!## ### ### km", "0.#########"],
    ),
    (
        None,
        ["", "follow ", "install "],
        ["*@!.#.#", "*@2x.png", "* @*", "*@latest", "* @ !#"],
    ),
    (
        None,
        [""],
        [
            "# # # # # # # #",
            "!# !# !# !# !# !# !#",
            "19## 19## 20## 20##",
            "1#########",
            "1############",
        ],
    ),
]

# Formats of non-PII numbers placed next to a value: expiry dates, security codes, years, postcodes and counts.
ADJACENT_NUMBER_FORMATS = [
    "0!/2#",
    "1#/20##",
    "0!/2# ###",
    "###",
    "20##",
    "!####",
    "!#",
]

_TEMPLATES_TYPE = (
    "array<struct<kind string, phrases array<string>, formats array<string>>>"
)
_FALLBACK_WORDS = ["alpha", "bravo", "charlie", "delta"]
_MAX_WORDS = 1000


def generate_labelled_examples(
    docs: DataFrame,
    *,
    text_column: str = "text",
    count: int = 9000,
    max_documents: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``, using words from up to ``max_documents`` documents."""
    tokens = regexp_extract_all("text", lit(r"(?<!\S)[a-z]{2,12}(?!\S)"), 0)
    words = (
        sample_texts(docs, text_column, max_documents)
        .select(explode(tokens).alias("word"))
        .distinct()
    )
    words = [
        word for (word,) in words.orderBy(xxhash64("word")).limit(_MAX_WORDS).collect()
    ] or _FALLBACK_WORDS
    templates_json = json.dumps(
        [dict(zip(("kind", "phrases", "formats"), template)) for template in TEMPLATES]
    )

    def random_int_sql(limit: int | str, salt: str) -> str:
        return f"int(pmod(xxhash64({seed}, id, {salt}), {limit}))"

    def random_choice_sql(array: str, salt: str) -> str:
        return f"{array}[{random_int_sql(f'size({array})', salt)}]"

    def generate_value(formats: str, salt: int) -> Column:
        char_salt = f"{salt}, i"
        value_sql = f"""array_join(transform(split({random_choice_sql(formats, f'{salt}, -2')}, ''), (sign, i) -> CASE sign
            WHEN '#' THEN string({random_int_sql(10, char_salt)})
            WHEN '!' THEN string(1 + {random_int_sql(9, char_salt)})
            WHEN '%' THEN string({random_int_sql(256, char_salt)})
            WHEN '^' THEN char(65 + {random_int_sql(26, char_salt)})
            WHEN '&' THEN lower(hex({random_int_sql(16, char_salt)}))
            WHEN '*' THEN {random_choice_sql('words', char_salt)}
            ELSE sign END), '')"""
        return let(expr(value_sql), _with_check_digit)

    def span_sql(prefix: str, value: str) -> str:
        return f"named_struct('kind', kind, 'start', length({prefix}), 'end', length({prefix}) + length({value}))"

    phrase = random_choice_sql("template.phrases", "-3")
    separator = random_choice_sql("array(' ', '. ', ', ', '\\n')", "-4")
    layout = random_choice_sql(
        "concat(array('twice', 'followed', 'preceded'), array_repeat('alone', 6))", "-8"
    )
    examples = (
        docs.sparkSession.range(count)
        .withColumn("words", split(lit(" ".join(words)), " "))
        .withColumn("templates", from_json(lit(templates_json), _TEMPLATES_TYPE))
        .withColumns(
            {
                "template": expr(random_choice_sql("templates", "-1")),
                "neighbours": lit(ADJACENT_NUMBER_FORMATS),
            }
        )
        .withColumns(
            {
                "value": generate_value("template.formats", 0),
                "second": generate_value("template.formats", 1),
            }
        )
        .withColumns(
            {"neighbour": generate_value("neighbours", 2), "layout": expr(layout)}
        )
        .selectExpr(
            "template.kind",
            "layout",
            f"""concat_ws(' ', {random_choice_sql('words', '-5')}, {random_choice_sql('words', '-6')}, {phrase})
                || IF(layout = 'preceded', neighbour || ' ', '') AS lead""",
            "value",
            "second",
            f"""CASE layout WHEN 'twice' THEN ' ' || second WHEN 'followed' THEN ' ' || neighbour ELSE '' END
                || {separator} || {random_choice_sql('words', '-7')} AS tail""",
        )
    )
    first_span = span_sql("lead", "value")
    second_span = span_sql("lead || value || ' '", "second")
    spans = f"slice(array({first_span}, {second_span}), 1, IF(kind IS NULL, 0, IF(layout = 'twice', 2, 1)))"
    return checkpoint(
        examples.selectExpr("concat(lead, value, tail) AS text", f"{spans} AS spans")
    )


def _with_check_digit(value: Column) -> Column:
    check_digit = (
        10 - luhn_remainder(concat(regexp_replace(value, "[^0-9]", ""), lit("0")))
    ) % 10
    with_valid_digit = replace(value, lit("="), check_digit.cast("string"))
    return replace(with_valid_digit, lit("~"), ((check_digit + 1) % 10).cast("string"))
