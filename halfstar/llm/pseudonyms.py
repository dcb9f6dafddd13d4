"""Format-preserving pseudonymisation of personal data.

Each value is validated, encoded as an integer, and mapped by a keyed permutation to a valid value
of the same format. Equal values therefore get equal pseudonyms in every document and distinct
values never collide, without a lookup table or a shuffle. Anyone with the key can restore the
originals.
"""

import hashlib
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from ipaddress import ip_address
from itertools import cycle
from math import prod
from string import digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import map_rows_in_arrow
from halfstar.llm.corpus import sanitize_text, expand_struct
from halfstar.llm.feistel import FeistelPermutation
from halfstar.llm.personal_data import (
    CARD_LEADING_DIGITS,
    FIRST_DAY,
    LAST_DAY,
    ORDINAL_SUFFIX,
    extract_digits,
    find_pii,
    is_card,
    is_iban,
    is_north_american,
    is_ssn,
    luhn_sum,
    plain,
    read_date,
)

# Longer local parts and secrets are permuted in chained blocks, each keyed by all previous blocks.
BLOCK_CHARACTERS = 64

# Number of permuted bits by IP version. The remaining IPv6 bits mark the public address range.
_ADDRESS_BITS = {4: 32, 6: 125}

_UNICODE_KINDS = {"email", "secret"}
_RESULT_SCHEMA = "clean_text string, n_replaced long, replaced map<string, long>"
_character_class_cache: dict[str, str] = {}


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Add ``clean_text``, the replacement count ``n_replaced``, and counts by kind in ``replaced``.

    Replaces payment cards (Luhn check), IBANs (mod 97), US social security numbers, phone numbers,
    IPv4 and public IPv6 addresses, calendar dates from 1900 to 2099, e-mail local parts, access
    keys and tokens, and passwords in assignments or URLs. A pseudonym passes the same validation
    and preserves the separators, the script of the digits, a card's first digit and the country.
    Formatting does not affect which pseudonym a value gets, except for dates that parse only as
    day/month/year or month-day-year and for overlapping cards. Values that fail validation are left
    unchanged.

    Local parts and secrets of any length are replaced in full, each letter by one of the same
    script and case. A null text stays null, and a text without personal data is unchanged. Rows are
    processed independently, so ids, duplicates and row order do not affect the result.
    """
    return _apply_pseudonyms(docs, Pseudonyms(key.encode(), step=1))


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymise`, up to the formatting of dates and IPv6 addresses.

    Both are restored with standard padding, and an abbreviated month is restored in full if its
    pseudonym was May. A pseudonym that happens to form another valid value with the digits directly
    before it, such as a card inside a mistyped IBAN, is detected as that value and not restored.
    """
    return _apply_pseudonyms(docs, Pseudonyms(key.encode(), step=-1))


def _apply_pseudonyms(docs: DataFrame, pseudonyms: "Pseudonyms") -> DataFrame:
    if not pseudonyms.key:
        raise ValueError("the key must not be empty")
    rewritten = expand_struct(
        docs,
        map_rows_in_arrow(pseudonyms.rewrite_batches, _RESULT_SCHEMA, sanitize_text()),
    )
    return rewritten.withColumn("clean_text", F.coalesce("clean_text", "text"))


@dataclass(frozen=True)
class Pseudonyms:
    """Keyed format-preserving permutations. Each PII kind has a method that takes a valid value."""

    key: bytes
    step: int = 1

    def rewrite_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Rewrite each batch, emitting null for unchanged texts to avoid sending them back."""
        for batch in batches:
            results = [self.rewrite(text) for text in batch["text"].to_pylist()]
            changed_texts = [text if counts else None for text, counts in results]
            counts_by_kind = [sorted(counts.items()) for _, counts in results]
            yield pa.record_batch(
                {
                    "clean_text": pa.array(changed_texts, pa.string()),
                    "n_replaced": [counts.total() for _, counts in results],
                    "replaced": pa.array(
                        counts_by_kind, pa.map_(pa.string(), pa.int64())
                    ),
                }
            )

    def rewrite(self, text: str) -> tuple[str, Counter]:
        counts = Counter()

        def rewrite_line(line: str) -> str:
            if not (matches := find_pii(normalized := plain(line))):
                return line
            parts, pos = [], 0
            for match, next_match in zip(matches, [*matches[1:], None]):
                if match.start < pos:
                    continue
                end = (
                    next_match.end
                    if next_match and next_match.start < match.end
                    else match.end
                )
                original = line[match.start : end]
                value = (
                    original
                    if match.kind in _UNICODE_KINDS
                    else normalized[match.start : end]
                )
                pseudonym = getattr(self, match.kind)(value)
                pseudonym = (
                    pseudonym
                    if value == original
                    else _match_original_format(pseudonym, original)
                )
                parts += [line[pos : match.start], pseudonym]
                counts[match.kind] += parts[-1] != original
                pos = end
            return "".join(parts) + line[pos:]

        return "\n".join(map(rewrite_line, text.split("\n"))), +counts

    def card(self, value: str) -> str:
        """Permute a card number. Overlapping cards are permuted in turn and restored in reverse."""
        number = extract_digits(value)
        if len(number) % 4:
            return self._digits(
                "card",
                value,
                1,
                lambda candidate: _changes_card_detection(candidate, number),
            )
        for start in sorted({0, len(number) - 16})[:: self.step]:
            pseudonym = self._four_groups(number[start : start + 16])
            number = number[:start] + pseudonym + number[start + 16 :]
        return re.sub("[0-9]", "{}", value).format(*number)

    def ssn(self, value: str) -> str:
        return self._digits("ssn", value, 0, is_ssn)

    def iban(self, value: str) -> str:
        return self._digits(f"iban {value[:2].upper()}", value, 0, is_iban)

    def phone(self, value: str) -> str:
        if is_north_american(value):
            return self._digits(
                "phone", value, len(extract_digits(value)) - 10, is_north_american
            )
        return self._digits(
            "phone", value, 2, lambda candidate: not is_north_american(candidate)
        )

    def ip(self, value: str) -> str:
        address = ip_address(value)
        domain_size = 1 << _ADDRESS_BITS[address.version]
        number = int(address) % domain_size
        return str(address - number + self._number("ip", number, domain_size))

    def date(self, value: str) -> str:
        date_format, ordinal = read_date(value)

        def format_date(day_offset: int) -> str:
            new_date = date.fromordinal(FIRST_DAY + day_offset)
            day_text = (
                _format_ordinal(new_date.day)
                if ORDINAL_SUFFIX.search(value)
                else str(new_date.day)
            )
            return new_date.strftime(
                date_format.replace("%d", day_text)
                if " " in date_format
                else date_format
            )

        def has_same_format(day_offset: int) -> bool:
            return read_date(format_date(day_offset))[0].lower() == date_format.lower()

        return format_date(
            self._number(
                "date", ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, has_same_format
            )
        )

    def email(self, value: str) -> str:
        return self._in_blocks("email", value, self._name)

    def access_key(self, value: str) -> str:
        return self.secret(value)

    def secret(self, value: str) -> str:
        return self._in_blocks("secret", value, self._secret)

    def _in_blocks(
        self, tweak: str, value: str, permute: Callable[[str, str], str]
    ) -> str:
        blocks = []
        for start in range(0, len(value), BLOCK_CHARACTERS):
            block = value[start : start + BLOCK_CHARACTERS]
            blocks.append(permute(tweak, block))
            pseudonym = blocks[-1] if self.step > 0 else block
            tweak = hashlib.sha256((tweak + pseudonym).encode()).hexdigest()
        return "".join(blocks)

    def _name(self, tweak: str, value: str) -> str:
        return self._characters(tweak, value, list(map(_get_character_class, value)))

    def _secret(self, tweak: str, value: str) -> str:
        if _is_hex(value):
            return self._characters(
                tweak, value, [digits + "abcdef"] * len(value), _is_hex
            )
        return self._characters(
            tweak,
            value,
            list(map(_get_character_class, value)),
            lambda v: not _is_hex(v),
        )

    def _four_groups(self, number: str) -> str:
        """Permute 16 digits, preserving each group's Luhn sum and whether it can start a card.

        Combined with adjacent four-digit groups, a pseudonym then forms a valid card exactly where
        the original did. Otherwise, a year before a card would break one restoration in ten.
        """
        groups = [number[start : start + 4] for start in range(0, 16, 4)]
        lead_alphabets = [
            CARD_LEADING_DIGITS if group[0] in CARD_LEADING_DIGITS else "01789"
            for group in groups
        ]
        alphabets = [
            alphabet
            for lead in [number[0], *lead_alphabets[1:]]
            for alphabet in (lead, digits, digits)
        ]
        permuted = self._characters(
            "card", "".join(group[:3] for group in groups), alphabets
        )
        prefixes = [permuted[start : start + 3] for start in range(0, 12, 3)]
        check_digits = [
            (luhn_sum(old) - luhn_sum(f"{new}0")) % 10
            for old, new in zip(groups, prefixes)
        ]
        return "".join(
            f"{prefix}{check_digit}"
            for prefix, check_digit in zip(prefixes, check_digits)
        )

    def _digits(
        self, tweak: str, value: str, n_fixed: int, is_valid: Callable[[str], bool]
    ) -> str:
        """Permute all but the first ``n_fixed`` digits so that the result satisfies ``is_valid``."""
        alphabets = list(value)
        for position in [i for i, character in enumerate(value) if character in digits][
            n_fixed:
        ]:
            alphabets[position] = digits
        return self._characters(tweak, value, alphabets, is_valid)

    def _characters(
        self,
        tweak: str,
        value: str,
        alphabets: list[str],
        is_valid: Callable[[str], bool] = lambda value: True,
    ) -> str:
        """Permute ``value`` among the valid strings whose i-th character is in ``alphabets[i]``."""

        def decode(number: int) -> str:
            characters = []
            for alphabet in reversed(alphabets):
                number, index = divmod(number, len(alphabet))
                characters.append(alphabet[index])
            return "".join(reversed(characters))

        number = 0
        for character, alphabet in zip(value, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(character)
        domain_size = prod(map(len, alphabets))
        return decode(
            self._number(
                tweak,
                number,
                domain_size,
                lambda candidate: is_valid(decode(candidate)),
            )
        )

    def _number(
        self,
        tweak: str,
        number: int,
        domain_size: int,
        is_valid: Callable[[int], bool] = lambda n: True,
    ) -> int:
        return FeistelPermutation(self.key, tweak, domain_size).neighbour(
            number, self.step, is_valid
        )


def _match_original_format(pseudonym: str, original: str) -> str:
    """Format an ASCII pseudonym with the separators and digit script of the original."""
    separators = (character for character in original if not character.isalnum())
    zero_code_points = cycle(
        ord(digit) - int(digit) for digit in original if digit.isdecimal()
    )
    with_separators = re.sub(
        "[^0-9A-Za-z]", lambda match: next(separators, match[0]), pseudonym
    )
    return re.sub(
        "[0-9]",
        lambda match: chr(next(zero_code_points) + int(match[0])),
        with_separators,
    )


def _changes_card_detection(candidate: str, number: str) -> bool:
    """Return True if ``candidate`` is a valid card that preserves the validity of the first 16 digits.

    Sixteen valid digits are detected as a card regardless of what follows, so the pseudonym must
    agree with the original ``number`` on this.
    """
    return is_card(candidate) and is_card(extract_digits(candidate)[:16]) == is_card(
        number[:16]
    )


def _format_ordinal(day: int) -> str:
    return str(day) + {1: "st", 2: "nd", 3: "rd"}.get(
        day if day < 20 else day % 10, "th"
    )


def _is_hex(value: str) -> bool:
    return bool(re.fullmatch("[a-f]*[0-9][0-9a-f]*", value))


def _get_character_class(character: str) -> str:
    """Return the characters of the same category and script in the same 128-code-point block.

    A character that is not a letter, mark or number forms a class of its own.
    """

    def get_class_key(member: str) -> tuple[str, str]:
        return (
            unicodedata.category(member),
            unicodedata.name(member, "").partition(" ")[0],
        )

    if character not in _character_class_cache:
        block_start = ord(character) // 128 * 128
        class_key = get_class_key(character)
        same_class = "".join(
            c
            for c in map(chr, range(block_start, block_start + 128))
            if get_class_key(c) == class_key
        )
        members = same_class if class_key[0][0] in "LMN" else character
        _character_class_cache.update(dict.fromkeys(members, members))
    return _character_class_cache[character]
