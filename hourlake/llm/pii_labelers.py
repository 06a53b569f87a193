"""PII types, the regex patterns that extract candidate spans, and the labeling functions that vote on them.

Patterns use possessive quantifiers and are anchored at token boundaries, so matching takes linear time and
cannot overflow the stack on long sequences of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Amanda Ana Andreas Andrew Anna Anthony Antonio Barbara Bob Brian Camille Carlos Carmen Catherine Charles
    Christopher Claire Daniel David Elizabeth Emily Emma Francisco François Hans Isabel Isabelle Jacques James Jane
    Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Lucía Luis
    Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivia
    Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Steven Susan Thomas Ursula William
    Wolfgang
""".split()
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?"
# Context cues that appear directly before or after a name.
_NAME_CUES = (
    "attn|author|contact|dear|name|name is|patient|regards|signed|sincerely|written by"
)
_TRAILING_NAME_CUES = r",? (?:Jr|MD|PhD)\b| wrote:| <[^\s<>]+@"
# Words that indicate a place, institution or document rather than a person.
_NOT_SURNAMES = "Avenue|Bridge|College|Company|County|Foundation|Hospital|Institute|License|Park|Road|Street|University"
# Words that are capitalised in greetings and headings but are not names.
_NOT_NAMES = (
    "Appendix|Class|Customers?|Department|Details|Exhibit|Figure|Form|Information|Madam|Managers?|Members?|Office|"
    "Option|Our|Part|Plan|Section|Services?|Sir|Support|Table|Team|The|Type|Us|Users?|Vitamin|Your"
)
# Surname suffixes that rarely occur in ordinary words.
_SURNAME_SUFFIXES = "dóttir|enko|escu|oğlu|opoulos|[eo]vić|[eo]vich|[eo]wsk[ai]|shvili"
_SECRET_NAMES = "password|passwd|pwd|secret|token|api_key|api-key|apikey|access_key"
# API key prefixes used by well-known services.
_KEY_PREFIXES = (
    "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk-|[sr]k_live_|xox[abps]-"
)
_PLACEHOLDERS = "changeme|example|false|hidden|none|null|password|redacted|required|secret|true|your[-_a-z]*"
_MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|mail[0-9]*|outlook|proton|web|yahoo"
_SHARED_MAILBOXES = (
    "admin|contact|help|info|no-?reply|postmaster|sales|support|webmaster"
)
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
# Words that precede a non-personal identifier.
_NEGATIVE_CUES = "build|chapter|commit|invoice|isbn|order|release|section|serial|sku|tracking|version"
_UNITS = "bytes|cm|eur|kg|km|mb|ms|usd"
_PHONE_CUES = "call|cell|fax|mobile?|phone|tel|telefon|teléfono|téléphone"
_MAIL_CUES = "contact|correo|courriel|e-?mail|mail|mailto|write"

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_SURNAME = rf"(?:\p{{Lu}}\. |(?:da|de|del|di|van|van der|von) )?(?:Mac|Mc|O['’])?{_CAPITALISED_WORD}"
_NAME_EXCLUSION_LOOKAHEAD = (
    rf"(?!(?:{_TITLES}|(?i:{_NAME_CUES})|{_NOT_SURNAMES}|{_NOT_NAMES})(?!\p{{L}}))"
)
# Match the last two names in a capitalised sequence, since the first word may just be the start of a sentence.
_LAST_TWO_NAMES_LOOKAHEAD = (
    rf"(?=(?>{_CAPITALISED_WORD} {_SURNAME})(?!\p{{L}}| {_SURNAME}))"
)
_FULL_NAME = f"{_LAST_TWO_NAMES_LOOKAHEAD}{_NAME_EXCLUSION_LOOKAHEAD}{_CAPITALISED_WORD} {_NAME_EXCLUSION_LOOKAHEAD}{_SURNAME}"
_AT = r" ?[\[(](?:at|AT)[\])] ?"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?|\.)"
_ASSIGNED_SECRET = (
    rf"""(?<=(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?)[^\s"',;<>=:][^\s"',;<>]{{5,}}+"""
)


def _extract_digits(surface: Column) -> Column:
    return F.regexp_replace(surface, "[^0-9]++", "")


def _is_ipv4_address(surface: Column) -> Column:
    return surface.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card_number(surface: Column) -> Column:
    digits = _extract_digits(surface)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_iban(surface: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to numbers, test mod 97 == 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(surface, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("."), 0), F.lit(0), update_remainder
        )
        == 1
    )


def _contains_any(text: Column, characters: str) -> Column:
    return reduce(or_, map(text.contains, characters))


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda surface: surface.rlike(pattern)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII type. For a `base` type, a match is PII if and only if it is well-formed.

    `known` and `known_other` are gazetteer patterns for PII and non-PII values. `cues` and `sequels` match supporting
    context before and after a span. A text is searched only if it passes the `trigger` prefilter. For a `loose` type
    the format is typical but not required, so the format labeler abstains on a mismatch instead of voting against.
    """

    name: str
    pattern: str
    trigger: str
    is_well_formed: Callable[[Column], Column]
    cues: str
    known: str = "(?!)"
    known_other: str = "(?!)"
    sequels: str = "(?!)"
    base: bool = False
    loose: bool = False


# Cheap prefilters that rule out most texts before the slower patterns run.
TRIGGERS = {
    "at_sign": lambda text: text.contains("@"),
    "digit": lambda text: text.rlike("[0-9]"),
    "assignment": lambda text: _contains_any(text, "=:")
    & text.rlike(rf"""[=:](?<=(?i:{_SECRET_NAMES})["']? ?.)"""),
    "spelled_at": lambda text: _contains_any(text, "([")
    & text.rlike(r"[\[(](?:at|AT)[\])]"),
    "any": lambda text: text != "",
}

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
        lambda surface: surface.isNotNull(),
        _MAIL_CUES,
        known=rf"(?i)@(?:{_MAIL_PROVIDERS})\.",
        known_other=rf"(?i)^(?:{_SHARED_MAILBOXES})@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "digit",
        _is_ipv4_address,
        "address|client|host|ip|login|server",
        known_other=r"^(?:0|127|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "digit",
        _is_card_number,
        "amex|card|carte|karte|mastercard|tarjeta|visa",
        known=r"^(?=(?:[ -]?[0-9]){15,16}$)(?:4|5[1-5]|3[47]|6011)",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "digit",
        lambda surface: F.length(_extract_digits(surface)).between(9, 15),
        _PHONE_CUES,
        known=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|91)",
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )"
        r"(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}|0[1-9](?:[ /-]?[0-9]){7,10})"
        r"(?![ .-]?[0-9]|\w)",
        "digit",
        _regex_matcher(
            r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$|^0[1-9](?: [0-9]{2}){4}$"
        ),
        _PHONE_CUES,
        known_other=r"^\(?8(?:00|77|88)",
        loose=True,
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "digit",
        _regex_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        "security|ssn|taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "digit",
        _is_iban,
        "account|bank|compte|cuenta|iban|konto",
        known=f"^(?:{_IBAN_COUNTRIES})",
    ),
    PiiKind(
        "access_key",
        rf"\b(?:{_KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}+",
        "digit",
        _regex_matcher("^(?:A[KS]IA[A-Z0-9]{16}$|.{4}[^0-9]*+[0-9])"),
        "credentials?|key|token",
        known=f"^(?:{_KEY_PREFIXES})",
    ),
    PiiKind(
        "secret",
        rf"""(?<=[=: "'])(?<=[=:]|[=:][ "']|[=:] ["']){_ASSIGNED_SECRET}""",
        "assignment",
        _regex_matcher(r"^(?=[^0-9]*+[0-9])(?=\P{L}*+\p{L})[^(\[{]*+$"),
        _SECRET_NAMES,
        known_other=rf"(?i)^(?:{_PLACEHOLDERS})\W*$",
    ),
    PiiKind(
        "spelled_email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        "spelled_at",
        _regex_matcher(r"[. \])][A-Za-z]{2,6}$"),
        _MAIL_CUES,
        known=rf"(?i)(?:{_MAIL_PROVIDERS}){_DOT}",
        known_other=rf"(?i)^(?:{_SHARED_MAILBOXES})\b",
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}-])(?:(?:{'|'.join(GIVEN_NAMES)}) {_SURNAME}"
        rf"|(?<=\b(?:(?:{_TITLES})\.?|name is|Name:) ){_CAPITALISED_WORD}(?: {_SURNAME})?|{_FULL_NAME})",
        "any",
        _regex_matcher(
            rf" (?:\p{{Lu}}\. (?!The$)|Mc\p{{Lu}}|O['’]\p{{Lu}})|(?:{_SURNAME_SUFFIXES})$"
        ),
        rf"(?-i:{_TITLES})(?=\.? $)|(?:{_NAME_CUES})(?=[:,]?\s+$)",
        known=f"^(?:{'|'.join(GIVEN_NAMES)}) (?!(?:{_NOT_SURNAMES})$)",
        known_other=f" (?:{_NOT_SURNAMES})$",
        sequels=_TRAILING_NAME_CUES,
        loose=True,
    ),
)

# Two labeling functions each for the span's format, gazetteer lookups and the surrounding context.
LABELERS = (
    "regex_form",
    "regex_filler",
    "gazetteer",
    "gazetteer_other",
    "context_cue",
    "context_counter_cue",
)
SHAPE_FEATURES = ("is_long", "has_separators", "mixes_letters_and_digits")


def votes(kind: PiiKind, span: Column) -> Column:
    """Return each labeling function's vote on a span: 1 for PII, -1 for non-PII and 0 to abstain."""
    surface = span["surface"]
    is_placeholder = F.regexp_replace(surface, r"[ ./()+-]++", "").rlike(
        r"^(?:(.)\1*+$|[$%{]|(?i:x{4}))"
    )
    has_positive_cue = span["before"].rlike(
        rf"(?iu)(?<!\p{{L}})(?:{kind.cues})(?!\p{{L}})"
    )
    has_positive_cue |= span["after"].rlike(f"^(?:{kind.sequels})")
    has_negative_cue = span["before"].rlike(
        rf"(?i)\b(?:{_NEGATIVE_CUES})\b\W*(?:(?:id|no|number)\W*)?$"
    )
    has_negative_cue |= span["after"].rlike(rf"(?i)^ ?(?:{_UNITS})\b")
    return F.array(
        F.when(kind.is_well_formed(surface), 1).otherwise(0 if kind.loose else -1),
        -is_placeholder.cast("int"),
        surface.rlike(kind.known).cast("int"),
        -surface.rlike(kind.known_other).cast("int"),
        has_positive_cue.cast("int"),
        -has_negative_cue.cast("int"),
    )


def shapes(span: Column) -> Column:
    """Return shape features that no labeling function uses, to help the final classifier generalize."""
    surface = span["surface"]
    features = (
        F.length(surface) >= 12,
        surface.rlike("[ .@-]"),
        surface.rlike("[0-9]") & surface.rlike(r"\p{L}"),
    )
    return F.array(*(feature.cast("int") for feature in features))
