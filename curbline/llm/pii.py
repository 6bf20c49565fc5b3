"""PII detection and redaction.

Regular expressions find candidate spans, validators check them by checksum or range, and context
keywords raise or lower each span's score. Patterns that also match ordinary numbers, such as nine
digits, start below the threshold and are reported only when a supporting keyword is nearby.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame

from curbline.llm.texts import map_texts, to_utf8_bytes

MIN_SCORE = 0.5

_CONTEXT_CHARS = 48
_SUPPORT, _DOUBT = 0.3, 0.2
_WORD = regex.compile(r"\p{L}+")
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# IBAN lengths for the countries of the Single Euro Payments Area (SEPA).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Attributes:
        pattern: Regex whose leftmost non-overlapping matches are the candidates.
        confirms: Validator for a match. Invalid matches are dropped without retrying substrings.
        score: Base confidence of a valid match, before context adjustment.
        supporting, doubting: Space-separated lowercase keywords that raise or lower the score.
        needs: Prefilter characters. Every match contains at least one, so texts with none of them
            are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[str], bool]
    score: float
    supporting: str
    doubting: str = ""
    needs: str = "0123456789"

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each valid match in the text."""
        if not any(character in text for character in self.needs):
            return
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                yield self.kind, *match.span(), self._score_in_context(
                    text, *match.span()
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
        context_words = set(
            _WORD.findall(f"{left_context} {text[end : end + _CONTEXT_CHARS]}".lower())
        )
        boost = _SUPPORT * bool(context_words.intersection(self.supporting.split()))
        penalty = _DOUBT * bool(context_words.intersection(self.doubting.split()))
        return round(min(max(self.score + boost - penalty, 0), 1), 6)


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Return whether an IBAN passes the ISO 7064 mod-97 check."""
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_routing_number(text: str) -> bool:
    return (
        sum(
            weight * digit
            for weight, digit in zip((3, 7, 1) * 3, _extract_digits(text))
        )
        % 10
        == 0
    )


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_dni(text: str) -> bool:
    return _DNI_LETTERS[int(text[:8]) % 23] == text[-1]


def _iban_pattern() -> str:
    patterns = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    return rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(patterns)})\b"


_PHONE_WORDS = (
    "phone tel call mobile cell fax telefon handy téléphone portable teléfono móvil"
)
_NETWORK_WORDS = "ip ipv address host server client login adresse dirección"
_CATALOGUE_WORDS = "isbn order invoice serial sku tracking bestellung commande pedido"

# The lookbehinds in the first two patterns only skip positions that cannot start a leftmost match.
# This keeps matching linear on long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=bool,
        score=0.9,
        supporting="email mail mailto contact kontakt courriel correo",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=_is_ipv4,
        score=0.7,
        supporting=_NETWORK_WORDS,
        doubting="version release build section versión",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        confirms=is_card_number,
        score=0.7,
        supporting="card credit debit visa mastercard amex karte kreditkarte carte tarjeta",
        doubting=_CATALOGUE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=_is_phone_number,
        score=0.7,
        supporting=_PHONE_WORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        confirms=is_iban,
        score=0.8,
        supporting="iban account bank transfer konto compte banque cuenta banco",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)(?!\w)",
        confirms=_is_ipv6,
        score=0.6,
        supporting=_NETWORK_WORDS,
        needs=":",
    ),
    Recognizer(
        "dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        confirms=_is_dni,
        score=0.5,
        supporting="dni nif documento identidad",
        doubting=_CATALOGUE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=_is_social_security_number,
        score=0.35,
        supporting="ssn social security taxpayer",
        doubting=_CATALOGUE_WORDS,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        confirms=_is_routing_number,
        score=0.25,
        supporting="routing aba wire bank",
        doubting=_CATALOGUE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(.-]|[0-9)] )"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        confirms=_is_phone_number,
        score=0.3,
        supporting=_PHONE_WORDS,
        doubting=_CATALOGUE_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``score``).

    Spans are ordered by recognizer, then by start. Offsets are in code points, ``end`` is
    exclusive, and spans of different kinds may overlap. With the defaults, context cannot lower a
    valid email, ip, card or phone below the threshold. Null or empty text has no spans; null and
    duplicate ids are preserved. Texts of any length are scanned in full, in linear time and without
    a shuffle. Other columns are ignored, and empty input returns no rows.
    """

    def detect(text: bytes) -> list[Span]:
        return _find_spans(text.decode(errors="replace"), recognizers, min_score)

    return docs.select(
        "doc_id", map_texts(detect, _SPANS_TYPE, to_utf8_bytes()).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text becomes empty.
    """

    def redact(raw: bytes) -> str:
        text = raw.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end, _ in sorted(
            _find_spans(text, recognizers, min_score), key=lambda s: s[1]
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return docs.withColumn("text", map_texts(redact, "string", to_utf8_bytes()))


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    return [
        span
        for recognizer in recognizers
        for span in recognizer.spans(text)
        if span[3] >= min_score
    ]
