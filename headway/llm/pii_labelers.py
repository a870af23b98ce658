"""Candidates for personal data, and the labelers that vote on them: 1 for, -1 against, 0 to abstain."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.llm.spans import SpanPattern, case_by_kind

# The possessive quantifiers and look-behinds do not change what matches. They keep matching linear in time and
# prevent stack overflows on long runs of letters or digits.
BASE_PATTERNS = {
    "email": SpanPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": SpanPattern(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": SpanPattern(r"[0-9](?:[\x20-]?[0-9]){12,}+"),
    "phone": SpanPattern(r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}

FURTHER_PATTERNS = {
    "local_phone": SpanPattern(
        r"[(0-9](?<![0-9+].)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
    ),
    "national_id": SpanPattern(
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-"
    ),
    "birth_date": SpanPattern(
        r"\d(?<!\d{2})(?:\d{3}-\d{2}-\d{2}|\d?[./]\d{1,2}[./]\d{4})(?!\d)"
    ),
    "address": SpanPattern(r"[0-9](?<![0-9]{2})[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}+"),
    "person": SpanPattern(r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})"),
}

# Gazetteers: common given names, street words, mail providers, card issuer prefixes and calling codes.
GIVEN_NAMES = (
    "ahmed|alice|ana|andrea|anna|anne|antonio|barbara|carlos|carmen|charles|claire|daniel|david|elena|elizabeth|emily|"
    "emma|fatima|george|hans|isabel|james|jane|javier|jean|jennifer|john|jose|josé|joseph|juan|julia|klaus|laura|"
    "linda|louis|lucas|luis|maria|maría|marie|martin|mary|michael|michel|mohamed|nicolas|olivia|patricia|paul|peter|"
    "pierre|richard|robert|sabine|sarah|sophie|stefan|susan|thomas|ursula|wei|william"
)
STREET_WORDS = "avenue|ave|boulevard|blvd|calle|court|drive|lane|road|rd|rue|square|strasse|straße|street|way"
MAIL_PROVIDERS = (
    "aol|gmail|gmx|hotmail|icloud|live|mail|orange|outlook|proton|web|yahoo"
)
CARD_ISSUERS = "2[2-7]|3[457]|4|5[1-5]|6011|62|65"
CALLING_CODES = "1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58]"

# Gazetteers of non-personal values: role mailboxes, private networks and words in organisation names.
ROLE_MAILBOXES = (
    "abuse|admin|contact|help|info|no-?reply|office|postmaster|sales|support|webmaster"
)
PRIVATE_NETWORKS = r"0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168|255"
ORGANISATIONS = "bank|college|company|foundation|hotel|inc|institute|license|ltd|museum|school|station|university"

# Context keywords that typically precede each kind of PII.
PHONE_KEYWORDS = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
CONTEXT_KEYWORDS = {
    "email": "contact|correo|courriel|e-?mail|mail|write",
    "ip": "client|ip|login|visitor",
    "card": "amex|card|carte|karte|mastercard|tarjeta|visa",
    "phone": PHONE_KEYWORDS,
    "local_phone": PHONE_KEYWORDS,
    "national_id": "social security|ssn|taxpayer",
    "birth_date": "birth|birthday|born|dob|geboren|nacimiento|naissance",
    "address": "address|adresse|dirección|lives?|living|resides?|ship",
    "person": "dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|patient|señora?|signed|sincerely",
}
POSSESSIVES = "her|his|mein|meine|mon|my|your"
TECHNICAL_KEYWORDS = (
    "build|invoice|isbn|order|part|release|serial|sku|ticket|tracking|version"
)


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits has a valid Luhn check digit."""

    def luhn_term(digit: Column, idx: Column) -> Column:
        weighted = digit.try_cast("int") * (idx % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def well_formed() -> Column:
    """Check whether a candidate's ``value`` passes strict validation for its kind; null if the kind has no check."""
    value = F.col("value")
    digits = F.regexp_replace("value", "[^0-9]", "")
    checks = {
        "email": F.lit(True),
        "ip": F.forall(
            F.split(value, r"\."),
            lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
        ),
        "card": F.length(digits).between(13, 19) & passes_luhn(digits),
        "phone": F.length(digits).between(9, 15),
        "local_phone": value.rlike(r"^(?:\([02-9][0-9]+\)|[02-9][0-9]+)[ .-]"),
        "national_id": ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    }
    return case_by_kind(checks)


def build_labelers() -> dict[str, dict[str, Column]]:
    """Build vote expressions over a candidate's ``value``, ``before`` and ``after``, keyed by family and labeler."""
    value = F.lower("value")
    before = F.lower("before")
    kind = F.col("kind")
    gazetteer_checks = {
        "email": value.rlike(f"^(?:{GIVEN_NAMES})|@(?:{MAIL_PROVIDERS})"),
        "card": value.rlike(f"^(?:{CARD_ISSUERS})") & (F.length(value) <= 24),
        "phone": value.rlike(rf"^\+(?:{CALLING_CODES})")
        & F.length(value).between(9, 24),
        "address": _has_word(value, STREET_WORDS),
        "person": value.rlike(f"^(?:{GIVEN_NAMES}) "),
    }
    non_personal_checks = {
        "email": value.rlike(f"^(?:{ROLE_MAILBOXES})@"),
        "ip": value.rlike(rf"^(?:{PRIVATE_NETWORKS})\."),
        "person": _has_word(value, f"{ORGANISATIONS}|{STREET_WORDS}"),
    }
    has_keyword = case_by_kind(
        {
            name: _has_word(before, keywords)
            for name, keywords in CONTEXT_KEYWORDS.items()
        }
    )
    is_placeholder = value.rlike(r"^(\p{L}++) \1$|^\D*+([0-9])(?:\2|\D)*+$")
    is_embedded = before.rlike(r"[\p{L}0-9_/=#]\z") | F.col("after").rlike(
        r"^(?:[\p{L}_/]|[.,]?[0-9])"
    )
    return {
        "regex": {
            "well_formed": _vote(well_formed(), ~well_formed()),
            "filler": _vote(against=is_placeholder),
            "embedded": _vote(against=is_embedded),
        },
        "gazetteer": {
            "listed": _vote(
                case_by_kind(gazetteer_checks),
                kind.isin("address", "card", "person", "phone") & ~has_keyword,
            ),
            "impersonal": _vote(against=case_by_kind(non_personal_checks)),
        },
        "context": {
            "announced": _vote(has_keyword, (kind == "birth_date") | ~well_formed()),
            "possessive": _vote(_has_word(before, POSSESSIVES) & well_formed()),
            "technical": _vote(against=_has_word(before, TECHNICAL_KEYWORDS)),
        },
    }


def _has_word(text: Column, words: str) -> Column:
    return text.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})")


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return F.when(F.lit(in_favour), 1).when(F.lit(against), -1).otherwise(0)
