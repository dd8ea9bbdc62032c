"""PII detection rules: the candidate pattern, validator and context words for each PII type."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]


@dataclass(frozen=True)
class Rule:
    """A detection rule for one type of PII.

    Attributes:
        kind: PII type used to label matching spans.
        propose: Yields the start and end offsets of every candidate in a text, in linear time.
        confirm: Validates a candidate's checksum or format. Invalid ones are dropped without trying a shorter match.
        score: Score of a valid candidate before the context adjustment.
        context: Lowercase words that raise the score when they appear in the context window.
        base: Whether valid spans are reported regardless of score.
    """

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]
    base: bool = False


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812)."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN (ISO 13616)."""
    rotated = iban[4:] + iban[:4]
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def regex_finder(pattern: str) -> CandidateFinder:
    """Build a finder that yields the spans of a pattern's leftmost non-overlapping matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"


def _find_email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain and extending left. Matching the local part first would be quadratic."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


_ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")


def _find_bank_accounts(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, trimming short trailing uppercase words like "BIC" that match as an extra group."""
    for match in _ACCOUNT.finditer(text):
        candidate = match[0]
        while " " in candidate and not _is_bank_account(candidate):
            candidate = candidate.rpartition(" ")[0]
        yield match.start(), match.start() + len(candidate)


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]", "", candidate)


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return sum(map(bool, candidate.split(":"))) >= 3


def _is_card(candidate: str) -> bool:
    return 12 <= len(digits := _extract_digits(candidate)) <= 19 and passes_luhn(digits)


def _is_phone(candidate: str) -> bool:
    return 9 <= len(_extract_digits(candidate)) <= 15


def _is_bank_account(candidate: str) -> bool:
    return 15 <= len(iban := candidate.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_us_social_security(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_french_social_security(candidate: str) -> bool:
    number, check_digits = divmod(int(_extract_digits(candidate)), 100)
    return check_digits == 97 - number % 97


# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
_SPANISH_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def _is_spanish_identity(candidate: str) -> bool:
    return candidate[-1] == _SPANISH_CHECK_LETTERS[int(candidate[:8]) % 23]


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Context words cover English, German, French and Spanish.
_MAIL_WORDS = _word_set("email mail contact write kontakt courriel correo contacto")
_IP_WORDS = _word_set("ip address host client login adresse dirección")
_CARD_WORDS = _word_set(
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_WORDS = _word_set(
    "phone tel telephone mobile call fax telefon handy téléphone portable teléfono móvil"
)
_BANK_WORDS = _word_set("iban account bank transfer konto compte banque cuenta banco")

# Words that suggest a non-personal identifier, such as a version or order number.
NEGATIVE_CONTEXT_WORDS = _word_set(
    "version release build isbn order invoice serial tracking sku bestellung rechnung commande facture pedido factura"
)

RULES = (
    Rule("email", _find_email_addresses, bool, 0.8, _MAIL_WORDS, base=True),
    Rule(
        "ip",
        regex_finder(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        _is_ip,
        0.6,
        _IP_WORDS,
        base=True,
    ),
    Rule(
        "card",
        regex_finder(r"[0-9](?:[ -]?[0-9])+"),
        _is_card,
        0.7,
        _CARD_WORDS,
        base=True,
    ),
    Rule(
        "phone",
        regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        _PHONE_WORDS,
        base=True,
    ),
    Rule("iban", _find_bank_accounts, _is_bank_account, 0.85, _BANK_WORDS),
    Rule(
        "ipv6",
        regex_finder(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        _is_ipv6,
        0.6,
        _IP_WORDS,
    ),
    Rule(
        "local_phone",
        regex_finder(
            r"(?<![\w+(.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}\b"
        ),
        _is_phone,
        0.3,
        _PHONE_WORDS,
    ),
    Rule(
        "us_ssn",
        regex_finder(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        _is_us_social_security,
        0.4,
        _word_set("ssn security"),
    ),
    Rule(
        "fr_nir",
        regex_finder(r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b"),
        _is_french_social_security,
        0.6,
        _word_set("nir insee sécurité sociale"),
    ),
    Rule(
        "es_dni",
        regex_finder(r"\b[0-9]{8}-?[A-Z]\b"),
        _is_spanish_identity,
        0.6,
        _word_set("dni nif identidad"),
    ),
)
