"""Generate training data by injecting synthetic PII and hard negatives into snippets of an unlabeled corpus."""

import math
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.documents import select_texts
from tillhouse.llm.pii.candidates import CONTEXT_CHARS
from tillhouse.operators.literals import literal_array
from tillhouse.storage.scratch import materialize

NUM_EXAMPLES = 4000

# Each placeholder in a format is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": digits,
    "?": ascii_lowercase,
    "^": ascii_uppercase + digits,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}

_PHONE_FORMATS = [
    "###-###-####",
    "###.###.####",
    "0### #######",
    "0# ## ## ## ##",
    "### ### ###",
    "##########",
]
_CARD_FORMATS = [
    "#### #### #### ####",
    "####-####-####-####",
    "################",
    "#### ###### #####",
    "#############",
]
_ID_FORMATS = ["###-##-####", "### ## ####", "#########"]
_DATE_FORMATS = ["19##-0#-1#", "1#.0#.19##", "0#/2#/19##", "#/#/200#"]
_TOKEN_FORMATS = ["%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 40]
_AMOUNT_FORMATS = [
    "#",
    "##",
    "19##",
    "#####",
    "##.##",
    "# ###",
    "19##-20##",
    "##-##",
    "#.##.#",
    "1#:##:##",
    "#######",
]
_NON_PII_PREFIXES = [
    "",
    "",
    "",
    "order ",
    "Invoice no. ",
    "ticket #",
    "serial: ",
    "tracking number ",
    "Rechnung ",
]

# All values are synthetic. Each template is (kind, prefixes, formats); kind is None for negative examples.
_TEMPLATES = [
    (
        "email",
        ["", "mail: ", "write to "],
        ["?????.???@????.com", "??? [at] ????? [dot] org", "????##(at)????.de"],
    ),
    (
        "ip",
        ["", "host ", "IP: "],
        ["1#.1##.#.##", "2001:db8::%%%:%%%%", "2001:db8:%%%%:%:%%%%:%%:%%%:%%%%"],
    ),
    (
        "phone",
        ["", "tel. "],
        ["+1 (###) 555-####", "+44 ## #### ####", "(###) ###-####"],
    ),
    (
        "phone",
        [
            "phone: ",
            "call me on ",
            "Tel. ",
            "mobile ",
            "Telefon ",
            "téléphone : ",
            "fax ",
        ],
        _PHONE_FORMATS,
    ),
    (
        "card",
        ["card ", "Visa: ", "my card number is ", "Karte ", "tarjeta "],
        _CARD_FORMATS,
    ),
    (
        "national_id",
        ["SSN ", "ssn: ", "social security number ", "tax id ", "passport no. "],
        _ID_FORMATS,
    ),
    (
        "iban",
        ["", "IBAN "],
        [
            "DE89 3704 0044 0532 0130 00",
            "GB82WEST12345698765432",
            "NL91 ABNA 0417 1643 00",
        ],
    ),
    (
        "iban",
        ["IBAN: ", "account ", "Konto "],
        ["DE## #### #### #### #### ##", "FR#########################"],
    ),
    (
        "birth_date",
        ["born ", "born on ", "date of birth: ", "DOB ", "geboren am "],
        _DATE_FORMATS,
    ),
    (
        "secret",
        ["", "", "key="],
        [
            "AKIA" + "^" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
            "xoxb-####-" + "*" * 20,
        ],
    ),
    (
        "secret",
        ['token = "', "api_key: ", "SECRET=", "password '", "Bearer "],
        _TOKEN_FORMATS,
    ),
    (None, _NON_PII_PREFIXES, _PHONE_FORMATS),
    (None, _NON_PII_PREFIXES, _CARD_FORMATS),
    (None, _NON_PII_PREFIXES, _ID_FORMATS),
    (
        None,
        _NON_PII_PREFIXES,
        [
            "AB## #### #### ####",
            "ZX############",
            "978-#-##-######-#",
            "+# ###",
            "+##.##",
        ],
    ),
    (None, ["", "", "commit ", "sha256: ", 'checksum = "', "build/"], _TOKEN_FORMATS),
    (
        None,
        ["", "see "],
        ["??????/????_20##/???????", "????????-??????-v#", "?????????##?????????"],
    ),
    (None, ["", "", "on ", "published ", "updated: ", "due "], _DATE_FORMATS),
    (None, ["", "version ", "build "], ["#.#.9##.####", "1#.#.3####.##", "#.#.#"]),
    (
        None,
        ["", "page ", "card ", "call at ", "born in ", "phone model ", "account of "],
        _AMOUNT_FORMATS,
    ),
]


def generate_synthetic_examples(
    docs: DataFrame, count: int = NUM_EXAMPLES
) -> DataFrame:
    """Generate about `count` short texts (`doc_id`, `text`), each with one injected value and ground-truth `spans`.

    The surrounding text is sampled from at most `count` documents, with digits and @ signs removed so that it
    does not introduce unlabeled PII. An empty corpus yields no examples.
    """
    middle = substring("text", (length("text") / 2).cast("int"), 2 * CONTEXT_CHARS)
    snippets = select_texts(docs).select(
        "doc_id", regexp_replace(middle, "[0-9@]", "").alias("prose")
    )
    sample = materialize(snippets.orderBy(xxhash64("doc_id"), "prose").limit(count))
    copies = sample.withColumn(
        "copy", explode(sequence(lit(1), lit(math.ceil(count / (sample.count() or 1)))))
    )

    def pick(options: Column, *salt: Column) -> Column:
        return get(options, pmod(xxhash64("doc_id", *salt), size(options)).cast("int"))

    def render_char(char: Column, index: Column) -> Column:
        cases = [
            when(char == key, pick(split(lit(alphabet), ""), index))
            for key, alphabet in _ALPHABETS.items()
        ]
        return coalesce(*cases, char)

    templates = literal_array(
        _TEMPLATES, "kind string, leads array<string>, shapes array<string>"
    )
    with_ids = copies.select(xxhash64("doc_id", "copy").alias("doc_id"), "prose")
    with_templates = with_ids.select(
        "*", inline(array(pick(templates, lit("template"))))
    )
    rendered = with_templates.withColumns(
        {
            "head": concat(
                left("prose", lit(CONTEXT_CHARS)),
                lit(" "),
                pick(col("leads"), lit("lead")),
            ),
            "value": array_join(
                transform(split(pick(col("shapes"), lit("shape")), ""), render_char), ""
            ),
        }
    )
    start = length("head").cast("bigint")
    injected_span = struct(
        "kind", start.alias("start"), (start + length("value")).alias("end")
    )
    text = concat(
        "head", "value", lit(" "), substring("prose", CONTEXT_CHARS + 1, CONTEXT_CHARS)
    )
    spans = F.filter(array(injected_span), lambda span: span["kind"].isNotNull())
    return rendered.select("doc_id", text.alias("text"), spans.alias("spans"))
