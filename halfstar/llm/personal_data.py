"""Detection of PII in a line of text: personal numbers, dates, e-mail local parts and credentials.

Regex matches are only candidates. One that fails validation is retried as every other kind (an IBAN
also with trailing groups removed), and the search then resumes inside it, so it cannot mask an
overlapping value. Values of any length are matched in full, in time linear in the line length.
"""

import re
import unicodedata
from collections.abc import Iterator
from datetime import date, datetime
from ipaddress import ip_address
from itertools import pairwise
from typing import NamedTuple

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

# Date formats keyed by their separators, in the order in which they are tried.
DATE_FORMATS = {
    "--": ["%Y-%m-%d", "%d-%m-%Y", "%m-%d-%Y", "%d-%b-%Y", "%d-%B-%Y"],
    "..": ["%d.%m.%Y", "%Y.%m.%d"],
    "//": ["%m/%d/%Y", "%d/%m/%Y", "%Y/%m/%d"],
    "  ": ["%d %B %Y", "%d %b %Y", "%B %d %Y", "%b %d %Y"],
    "   ": ["%d of %B %Y"],
    " , ": ["%B %d, %Y", "%b %d, %Y"],
}
ORDINAL_SUFFIX = re.compile("(?<=[0-9])(?:st|nd|rd|th)")

# Valid first digits of a payment card number.
CARD_LEADING_DIGITS = "23456"

# Country codes by IBAN length. A country's expected length is tried first, then all others.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}

_IBAN_LENGTH = {
    code: n for n, codes in IBAN_COUNTRIES.items() for code in codes.split()
}
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"
_TOKEN_END = r"(?![0-9A-Za-z])"
_DIGIT_GROUPS_END = rf"(?![ .-][0-9]){_TOKEN_END}"

# A name such as "dbPassword" or "PGPASSWORD" may have a few qualifiers before the keyword.
# Looking ahead for an assignment first avoids running that search on ordinary words.
_QUALIFIERS = "(?:[A-Za-z][a-z0-9]*+){0,4}?"
_GAP = r"[ \t]*+"
_ASSIGNMENT_LOOKAHEAD = r"(?=[0-9A-Za-z]++(?:[\"' \t]*+[=:]|[_-][Kk]))"
_PASSWORD_KEYWORDS = "password|passphrase|passwd|pwd"
_SECRET_KEYWORDS = (
    rf"{_PASSWORD_KEYWORDS}|secret|token|(?:access|api|private|secret)[_-]?key"
)
_PASSWORD_NAME, _SECRET_NAME = (
    rf"{_ASSIGNMENT_LOOKAHEAD}{_QUALIFIERS}(?i:{names})[\"']?{_GAP}"
    for names in (_PASSWORD_KEYWORDS, _SECRET_KEYWORDS)
)
_BASE64 = "[0-9A-Za-z_-]"

# Matches non-ASCII digits, typographic spaces, and typographic hyphens between digits.
_TYPOGRAPHIC = re.compile(
    r"[^\x00-\x7f]"
    r"(?:(?<=[\d\xa0\u2002-\u200a\u202f\u3000])|(?<=\d[\u2010-\u2013\u2212\uff0d])(?=\d))"
)

# Thai, Lao, kana and Chinese are written without spaces, so a switch to Latin script is treated as
# the boundary of an e-mail local part.
_UNSPACED_SCRIPT_CHAR = r"[฀-໿぀-鿿]"
_COMBINING_MARKS = "".join(
    c for c in map(chr, range(1 << 16)) if unicodedata.category(c)[0] == "M"
)
_LOCAL_PART_CHAR = rf"[\w.%+{_COMBINING_MARKS}-]"
_PROSE_BEFORE_LOCAL_PART = re.compile(
    rf".*{_UNSPACED_SCRIPT_CHAR}(?=[A-Za-z]|[0-9]{{5}})"
)

# One pattern per kind. The capture group is the value; the surrounding context is not replaced.
_PATTERNS = {
    "in_address": r"(?<=://)[^\s:/@]*+:([^\s/@]++)@",
    "email": rf"(?<!{_LOCAL_PART_CHAR})({_LOCAL_PART_CHAR}++)@(?:[\w{_COMBINING_MARKS}-]++\.)\w",
    "access_key": r"(?:(?:AKIA|ASIA|gh[pousr]_|sk_live_|sk-)(?=[0-9A-Za-z]{16})"
    r"|(?<![_-])(?:sk[_-](?:(?:proj|live|test)[_-]|(?=[a-z_-]*+[0-9A-Z]))"
    rf"|AIza|github_pat_|glpat-|xox[abprs]-))({_BASE64}{{16,}}+)",
    "web_token": rf"(?<![_-])eyJ({_BASE64}{{8,}}+(?:\.{_BASE64}{{8,}}+){{2,}}+)",
    "in_header": rf"(?:(?i:authorization[\"']?:{_GAP}[\"']?(?:basic|bearer|token))"
    r"|Bearer(?= [A-Za-z._~+/-]*+[0-9])) ([0-9A-Za-z._~+/-]{8,}+)",
    "in_quotes": rf"{_PASSWORD_NAME}[=:]{_GAP}[\"'](?=\w)"
    r"((?<=\")[^\"]{6,}+(?=\")|(?<=')[^']{6,}+(?='))",
    "secret": rf"{_SECRET_NAME}(?:={_GAP}[\"']?|:{_GAP}[\"'])([^\s\"']{{6,}}+)",
    "after_colon": rf"{_SECRET_NAME}:{_GAP}([^\s\"']{{6}})",
    "iban": r"((?ai:[A-Z]{2}[0-9]{2}(?:[ -]?[0-9A-Z]{4}){2,7}(?:[ -]?[0-9A-Z]{1,3})?))"
    + _TOKEN_END,
    "card": rf"([0-9]{{4}}(?:[0-9]{{9,15}}|(?:[ -][0-9]{{4}}){{3}}|(?:\.[0-9]{{4}}){{3}}"
    rf"|[ -][0-9]{{6}}[ -][0-9]{{4,5}})){_TOKEN_END}",
    "uneven_card": rf"((?:[0-9]{{4}}[ -]){{3,4}}[0-9]{{1,3}}){_DIGIT_GROUPS_END}",
    "ssn": rf"(?<![0-9]-)([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})(?!-[0-9]){_TOKEN_END}",
    "spaced_ssn": rf"(?<![0-9][ .-])([0-9]{{3}} [0-9]{{2}} [0-9]{{4}}){_DIGIT_GROUPS_END}",
    "phone": r"((?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    rf"|\+1[0-9]{{10}}|\+[2-9](?:\)?[ .-]?\(?[0-9]){{7,14}}){_TOKEN_END}",
    "ip": rf"(?<![0-9]\.)([0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}})(?!\.[0-9]){_TOKEN_END}",
    "ipv6": rf"([23][0-9A-Fa-f]{{3}}(?:::?[0-9A-Fa-f]{{1,4}}){{2,7}})(?![:.][0-9A-Fa-f]){_TOKEN_END}",
    "date": r"([0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}"
    rf"|{_DAY}(?: of |[ -]){_MONTH}[ -][0-9]{{4}}|{_MONTH} {_DAY},? [0-9]{{4}})(?![0-9])",
}
_PATTERN_TO_KIND = {
    "in_address": "secret",
    "web_token": "access_key",
    "in_header": "access_key",
    "in_quotes": "secret",
    "uneven_card": "card",
    "spaced_ssn": "ssn",
    "ipv6": "ip",
}
_COMPILED_PATTERNS = [
    (kind, re.compile(pattern)) for kind, pattern in _PATTERNS.items()
]
_COMBINED_PATTERN = re.compile(rf"(?<![0-9A-Za-z])(?:{'|'.join(_PATTERNS.values())})")
_PREFILTER_PATTERN = re.compile(r"[0-9@=:_AJ-](?:(?<![AJ])|[KS]IA|Iza|(?<=eyJ))")
_REST_OF_SECRET = re.compile(r"[^\s\"']*")
_UP_TO_DIGIT = re.compile(r"[^\s\"'0-9]*")
_FOUR_DIGIT_GROUPS = re.compile(rf"[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}{_TOKEN_END}")


class PiiMatch(NamedTuple):
    kind: str
    start: int
    end: int


def plain(line: str) -> str:
    """Normalize typographic digits, spaces and hyphens to ASCII, preserving character offsets."""

    def to_ascii(match: re.Match) -> str:
        return (
            str(int(match[0]))
            if match[0].isdecimal()
            else " " if match[0].isspace() else "-"
        )

    return line if line.isascii() else _TYPOGRAPHIC.sub(to_ascii, line)


def find_pii(line: str) -> list[PiiMatch]:
    """Return the validated matches, left to right, in a line normalized by :func:`plain`.

    Matches do not overlap, with one exception. In a longer sequence of four-digit groups, two
    overlapping spans can both be valid card numbers. This is ambiguous, so both are returned.
    """
    if not _PREFILTER_PATTERN.search(line):
        return []
    matches = []
    for match, next_match in pairwise(
        [*_PiiScanner(line), PiiMatch("end", len(line), len(line))]
    ):
        matches.append(match)
        if match.kind == "card" and _FOUR_DIGIT_GROUPS.match(line, match.start):
            overlaps = (
                _FOUR_DIGIT_GROUPS.match(line, match.end - n, next_match.start)
                for n in (4, 9, 14)
            )
            matches += [
                PiiMatch("card", *m.span()) for m in overlaps if m and is_card(m[0])
            ][:1]
    return matches


class _PiiScanner:
    def __init__(self, line: str):
        self._line, self._no_digit_before = line, 0

    def __iter__(self) -> Iterator[PiiMatch]:
        pos = 0
        while candidate := _COMBINED_PATTERN.search(self._line, pos):
            pos = candidate.start() + 1
            for kind, pattern in _COMPILED_PATTERNS[candidate.lastindex - 1 :]:
                match = pattern.match(self._line, candidate.start())
                if pii_match := match and self._validated(kind, *match.span(1)):
                    yield pii_match
                    pos = pii_match.end
                    break

    def _validated(self, kind: str, start: int, end: int) -> PiiMatch | None:
        line = self._line
        kind = _PATTERN_TO_KIND.get(kind, kind)
        if kind == "after_colon":
            return self._secret_with_digit(start)
        if kind == "iban":
            return self._iban(start, end)
        if kind == "email" and (
            prose := _PROSE_BEFORE_LOCAL_PART.match(line, start, end)
        ):
            start = prose.end()
        return (
            PiiMatch(kind, start, end)
            if _VALIDATORS.get(kind, bool)(line[start:end])
            else None
        )

    def _secret_with_digit(self, start: int) -> PiiMatch | None:
        """Match a secret after a colon only if it contains a digit, to distinguish it from prose.

        The scan position is cached so that no text is searched twice.
        """
        line = self._line
        stop = _UP_TO_DIGIT.match(line, max(start, self._no_digit_before)).end()
        self._no_digit_before, end = stop, _REST_OF_SECRET.match(line, stop).end()
        return PiiMatch("secret", start, end) if end > stop else None

    def _iban(self, start: int, end: int) -> PiiMatch | None:
        """Match a prefix that is a valid IBAN, since the pattern may also capture trailing text.

        Only uppercase candidates may differ from the country's expected length.
        """
        text = self._line[start:end]
        prefixes = [text[: group.end()] for group in re.finditer(r"\w+", text)][::-1]
        expected_length = _IBAN_LENGTH.get(text[:2].upper())
        preferred = [
            prefix
            for prefix in prefixes
            if sum(map(str.isalnum, prefix)) == expected_length
        ]
        iban = next(filter(is_iban, [*preferred, *filter(str.isupper, prefixes)]), None)
        return iban and PiiMatch("iban", start, start + len(iban))


def luhn_sum(number: str) -> int:
    reversed_digits = enumerate(map(int, reversed(number)))
    return sum(sum(divmod(digit << i % 2, 10)) for i, digit in reversed_digits) % 10


def is_card(value: str) -> bool:
    """Check that the first digit belongs to a card network and the Luhn checksum is valid."""
    return value[0] in CARD_LEADING_DIGITS and luhn_sum(extract_digits(value)) == 0


def is_iban(value: str) -> bool:
    compact = re.sub("[ -]", "", value)
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return (
        15 <= len(compact) <= 34
        and "02" <= compact[2:4] <= "98"
        and int(number) % 97 == 1
    )


def is_ssn(value: str) -> bool:
    area, group, serial = map(int, re.split("[ -]", value))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_north_american(value: str) -> bool:
    number = "+" * value.startswith("+") + extract_digits(value)
    return bool(re.fullmatch(r"(?:\+?1)?[2-9][0-9]{2}[2-9][0-9]{6}", number))


def is_phone(value: str) -> bool:
    return is_north_american(value) or value[0] == "+"


def is_ip(value: str) -> bool:
    try:
        ip_address(value)
    except ValueError:
        return False
    return True


def read_date(value: str) -> tuple[str, int] | None:
    """Return the first format that parses to a date in range and that date's ordinal, or None."""
    for date_format in DATE_FORMATS.get(re.sub(r"\w", "", value), []):
        try:
            ordinal = datetime.strptime(
                ORDINAL_SUFFIX.sub("", value), date_format
            ).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= ordinal <= LAST_DAY:
            return date_format, ordinal
    return None


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


_VALIDATORS = {
    "card": is_card,
    "ssn": is_ssn,
    "phone": is_phone,
    "ip": is_ip,
    "date": read_date,
}
