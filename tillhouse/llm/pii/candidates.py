"""Generate candidate PII spans and the features used to score them.

The patterns use possessive quantifiers and only match from the start of a character run. They are equivalent to
their backtracking forms, but run in linear time and without recursion on arbitrarily long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    conv,
    get,
    inline,
    lag,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 40

_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Context keywords indicating that the following number or code is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|ticket|part|serial|sku|isbn|tracking|version|build|commit|sha[0-9]*|md5|checksum|hash|"
    "published|updated|released|due|bestellung|rechnung|commande|facture|pedido|factura"
)
# Access key prefixes of widely used services.
_SECRET_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|xox[abpr]-|sk[-_]|eyJ"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of `kind` from the leftmost, non-overlapping matches of `pattern`.

    `cues` is a regex of context keywords for this kind, and `valid` validates a matched value. If `certain` is
    set, valid spans are always redacted. `needs` is a prefilter: every match contains one of these substrings,
    so texts without any of them are skipped.
    """

    kind: str
    pattern: str
    cues: str
    valid: Callable[[Column], Column] = lambda value: lit(True)
    certain: bool = False
    needs: tuple[str, ...] = tuple("0123456789")


_EMAIL_KEYWORDS = "e-?mail|mail|contact|write to|courriel|correo"
_HOST_KEYWORDS = "ip|ipv6|host|client|address|from"
_PHONE_KEYWORDS = "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_KEYWORDS,
        certain=True,
        needs=("@",),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _HOST_KEYWORDS,
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        certain=True,
    ),
    CandidateGenerator(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        "card|visa|mastercard|amex|karte|carte|tarjeta",
        _is_card_number,
        certain=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_KEYWORDS,
        lambda value: length(_extract_digits(value)).between(10, 15),
        certain=True,
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        _EMAIL_KEYWORDS,
        needs=("[at]", "(at)"),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{1,4}+::?+){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        _HOST_KEYWORDS,
        lambda value: value.rlike("::|(?::[^:]+){7}"),
        needs=(":",),
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}+(?![0-9])",
        _PHONE_KEYWORDS,
        lambda value: length(_extract_digits(value)).between(9, 12),
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        "ssn|social security|national id|tax id|passport",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "iban|account|konto|compte|cuenta",
        _is_iban,
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<!\w)[0-9]{1,4}+[./-][0-9]{1,2}+[./-][0-9]{1,4}+(?!\w)",
        "born|birth|dob|geboren|naissance|nacimiento",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+",
        "token|secret|key|password|bearer",
        lambda value: value.rlike(f"^(?:{_SECRET_KEY_PREFIXES})"),
    ),
)

KINDS = tuple(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))


def _select_by_generator(
    selector: Callable[[CandidateGenerator], Column | str | float],
) -> Column:
    """Build a CASE expression that returns the result of `selector` for each candidate's generator."""
    cases = [
        (col("generator") == index, selector(generator))
        for index, generator in enumerate(CANDIDATE_GENERATORS)
    ]
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def candidate_spans(texts: DataFrame) -> DataFrame:
    """Return candidate spans (`doc_id`, `kind`, `start`, `end`, `certain`, `features`), partitioned by `doc_id`.

    Offsets are zero-based code point indices, and `end` is exclusive. Only spans and their context are shuffled.
    """
    match_window = Window.partitionBy("doc_id", "generator").orderBy("number")
    end_offset = F.sum(col("gap") + length("value")).over(
        match_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    # In a list of values, the context keywords appear before the previous match.
    previous = lag(concat("before", "value"), default="").over(match_window)
    context_columns = {
        "end": end_offset,
        "before": right(concat(previous, "before"), lit(CONTEXT_CHARS)),
    }
    matches = _extract_matches(texts).repartition("doc_id").withColumns(context_columns)
    return matches.withColumn(
        "valid", _select_by_generator(lambda generator: generator.valid(col("value")))
    ).select(
        "doc_id",
        _select_by_generator(lambda generator: generator.kind).alias("kind"),
        (col("end") - length("value")).alias("start"),
        "end",
        (
            _select_by_generator(lambda generator: generator.certain) & col("valid")
        ).alias("certain"),
        array(*[feature.cast("int") for feature in _feature_columns()]).alias(
            "features"
        ),
    )


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return each match with its index (`number`), `gap` from the previous match, and `before`/`after` context."""
    text = col("text")

    def find_matches(generator: CandidateGenerator) -> Column:
        passes_prefilter = reduce(
            lambda acc, condition: acc | condition, map(text.contains, generator.needs)
        )
        return when(
            passes_prefilter, regexp_extract_all(text, lit(generator.pattern), 0)
        )

    def with_gaps(index: int, generator: CandidateGenerator) -> Column:
        values = col(f"found_{index}")
        gaps = when(size(values) > 0, split(text, generator.pattern))
        return struct(
            lit(index).alias("generator"), values.alias("values"), gaps.alias("gaps")
        )

    def build_match_struct(value: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            value.alias("value"),
            length(get("gaps", index)).alias("gap"),
            right(get("gaps", index), lit(CONTEXT_CHARS)).alias("before"),
            left(get("gaps", index + 1), lit(CONTEXT_CHARS)).alias("after"),
        )

    matches = texts.withColumns(
        {
            f"found_{index}": find_matches(generator)
            for index, generator in enumerate(CANDIDATE_GENERATORS)
        }
    )
    by_generator = matches.select(
        "doc_id",
        inline(
            array(*[with_gaps(*entry) for entry in enumerate(CANDIDATE_GENERATORS)])
        ),
    )
    return by_generator.select(
        "doc_id", "generator", inline(transform("values", build_match_struct))
    )


def _feature_columns() -> list[Column]:
    value = col("value")
    before = col("before")
    after = col("after")

    def has_preceding_keyword(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})s?(?!\p{{L}})")

    char_counts = [
        regexp_count(value, lit(regex))
        for regex in ("[0-9]", "[a-z]", "[A-Z]", " ", "-", r"\.", "[()]")
    ]
    return [
        *[col("generator") == index for index in range(len(CANDIDATE_GENERATORS))],
        col("valid"),
        length(value),
        *char_counts,
        _select_by_generator(lambda generator: has_preceding_keyword(generator.cues)),
        has_preceding_keyword(_NON_PII_KEYWORDS),
        before.rlike(r"""[:=]\s*["']?\z"""),
        before.rlike(r"[\p{L}0-9][./-]?\z"),
        after.rlike(r"^[./-]?[\p{L}0-9]"),
    ]
