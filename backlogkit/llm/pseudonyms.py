"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and addresses are recognised by form and then validated (check
digits, calendar, octet range). A keyed Feistel network permutes each value
within its own format: a card number becomes another valid card number, a date
another date. Equal values get equal pseudonyms in every document, so links
survive, and without the key they can't be undone.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Letters and digits that permute among themselves, and those of hexadecimal numbers.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEXADECIMAL = ("0123456789abcdef", "0123456789ABCDEF")
#: Characters that permute as one number, at most.
TOGETHER = 32
KINDS = ("email", "secret", "ip", "date", "card", "iban", "national_id", "phone")
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

# Possessive repeats, and no match that begins inside a run: the time grows with the length of a text only.
EMAIL = re.compile(r"(?<![\w.%+-])([A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*+)@((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})")
SECRET = re.compile(r"(?ai)\b((?:api[_-]?|access[_-]?|secret[_-]?)?(?:token|secret|password|passwd|key)[\"']?\s*[:=]\s*[\"']?)"
                    r"([A-Z0-9_+/-]{12,})")
ACCESS_KEY = re.compile(r"(?<!\w)((?:AKIA|ASIA))([A-Z0-9]{16})(?!\w)")
NUMBERS = re.compile(r"""(?x)(?<![\w.])(?:
    (?P<iban>[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?)
  | (?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.?\d)
  | (?P<date>[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} | [0-9]{4}/[0-9]{1,2}/[0-9]{1,2}
      | [0-9]{1,2}(?P<mark>[/.-])[0-9]{1,2}(?P=mark)(?:19|20)[0-9]{2})(?!\d)
  | (?P<national_id>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\d-])
  | (?P<card>[0-9](?:[ -]?[0-9]){12,18})(?!\d)
  | (?P<phone>(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4} | \+[0-9]{8,15})(?!\d)
)(?!\w)""")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,18}(?!\w)")
SEPARATOR = re.compile("[ -]")
IBAN_LENGTHS = {country: int(length) for length, countries in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FO,GL,NL 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:PT,ST 26:IS,TR 27:FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HU,LB,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU 31:MT,SC 32:LC").split())
    for country in countries.split(",")}


class Permutation:
    """A keyed permutation of 0..size-1 for any size: balanced Feistel rounds, walked until inside the range."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _mix(self, kind: str, size: int, turn: int, half: int, bits: int) -> int:
        data = f"{kind}:{size}:{turn}:{half}".encode()
        length = -(-bits // 8)
        digest = b""
        while len(digest) < length:
            digest += hashlib.blake2b(data + bytes([len(digest) // 64]), key=self.key).digest()
        return int.from_bytes(digest[:length], "big") & ((1 << bits) - 1)

    def __call__(self, value: int, size: int, kind: str, valid: Callable[[int], bool] = lambda _: True) -> int:
        """Permute the valid values below ``size``; ``value`` must be one of them."""
        bits = max(1, -(-(size - 1).bit_length() // 2))
        low = (1 << bits) - 1
        while True:
            left, right = value >> bits, value & low
            for turn in range(ROUNDS):
                left, right = right, left ^ self._mix(kind, size, turn, right, bits)
            value = left << bits | right
            if value < size and valid(value):
                return value


def _luhn(digits: str) -> int:
    """The digit that completes ``digits`` to a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _refill(pattern: str, characters: str) -> str:
    """Put ``characters`` in the places of the letters and digits of ``pattern``, separators staying."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in pattern)


def _stops(match: re.Match) -> list[int]:
    """Where a value at the start of ``match`` can end: at its end or before a separator, the longest first."""
    return [match.end(), *reversed([s.start() for s in SEPARATOR.finditer(match.string, match.start(), match.end())])]


def _readings(match: re.Match, kind: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and stop of the values that a match of :data:`NUMBERS` can hold, the likeliest first.

    Account and card numbers can have taken in a word or number beside them.
    """
    text, start = match.string, match.start()
    if kind == "iban":
        usual = IBAN_LENGTHS.get(text[start:start + 2])
        for stop in sorted(_stops(match), key=lambda stop: len(text[start:stop].replace(" ", "")) != usual):
            yield kind, start, stop
    elif kind != "card":
        yield kind, start, match.end()
        return
    for begin in [start, *(s.end() for s in SEPARATOR.finditer(text, start, match.end()))]:
        if longest := CARD.match(text, begin):
            for stop in _stops(longest):
                yield "card", begin, stop


class Pseudonyms:
    """Replace personal data in texts under one key."""

    def __init__(self, key: bytes):
        self.permute = Permutation(key)

    def _characters(self, text: str, kind: str, alphabets: Sequence[str] = ALPHABETS) -> str:
        """Permute every letter and digit within its own alphabet.

        Up to :data:`TOGETHER` places permute as one number. Longer texts are dealt into even blocks, each under a
        kind of its own that depends on all characters before it.
        """
        characters = "".join(filter(str.isalnum, text))
        blocks = -(-len(characters) // TOGETHER)
        edges = [len(characters) * i // max(blocks, 1) for i in range(blocks + 1)]
        out, before = [], hashlib.blake2b(digest_size=16)
        for start, stop in zip(edges, edges[1:]):
            block = characters[start:stop]
            own = [next(a for a in alphabets if c in a) for c in block]
            value, size = 0, 1
            for c, alphabet in zip(block, own):
                value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
            value = self.permute(value, size, f"{kind}:{before.hexdigest()}" if start else kind)
            before.update(block.encode())
            new = []
            for alphabet in reversed(own):
                value, place = divmod(value, len(alphabet))
                new.append(alphabet[place])
            out += reversed(new)
        return _refill(text, "".join(out))

    def email(self, match: re.Match) -> str:
        """The name and the host permute together; the top-level domain stays."""
        host, _, top = match[2].rpartition(".")
        return f"{self._characters(f'{match[1]}@{host}', 'email')}.{top}"

    def secret(self, match: re.Match) -> str:
        value = match[2]
        if not re.search(r"\d", value):
            return match[0]
        for digits in HEXADECIMAL:
            if not value.strip(digits):
                return match[1] + self._characters(value, "hex", [digits])
        return match[1] + self._characters(value, "secret")

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if len(digits) < 13 or _luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
            return None
        size = 10 ** (len(digits) - 1)
        lead = (lambda v: v >= size // 10) if digits[0] != "0" else (lambda v: v < size // 10)
        body = f"{self.permute(int(digits[:-1]), size, 'card', lead):0{len(digits) - 1}d}"
        return _refill(text, f"{body}{_luhn(body)}")

    def ip(self, text: str) -> str | None:
        parts = text.split(".")
        if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
            return None
        value = self.permute(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, "ip")
        return ".".join(map(str, value.to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        mark = re.search(r"\D", text)[0]
        parts = text.split(mark)
        order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0) if int(parts[1]) <= 12 else (2, 0, 1)
        try:
            day = datetime.date(*(int(parts[i]) for i in order)).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None

        def same_reading(value: int) -> bool:  # a month-first date stays one that can only be read so
            return order != (2, 0, 1) or datetime.date.fromordinal(FIRST_DAY + value).day > 12

        new = datetime.date.fromordinal(FIRST_DAY + self.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date",
                                                                 same_reading))
        fields = dict(zip(order, (f"{new.year:04d}", f"{new.month}", f"{new.day}")))
        wide = all(len(p) >= 2 for p in parts)
        return mark.join(fields[i].zfill(2) if wide else fields[i] for i in range(3))

    def national_id(self, text: str) -> str | None:
        def valid(value: int) -> bool:
            area, group, serial = value // 10 ** 6, value // 10 ** 4 % 100, value % 10 ** 4
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0

        value = int(text.replace("-", ""))
        return _refill(text, f"{self.permute(value, 10 ** 9, 'national_id', valid):09d}") if valid(value) else None

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")

        def remainder(country: str, check: str, account: str) -> int:
            return int("".join(str(int(c, 36)) for c in account + country + check)) % 97

        if not 15 <= len(plain) <= 34 or remainder(plain[:2], plain[2:4], plain[4:]) != 1:
            return None
        account = self._characters(plain[4:], "iban" + plain[:2])
        return _refill(text, f"{plain[:2]}{98 - remainder(plain[:2], '00', account):02d}{account}")

    def phone(self, text: str) -> str | None:
        code = re.match(r"\+\d{1,3}(?=[ .(-])", text)
        keep = code.end() if code else 0
        digits = re.sub(r"\D", "", text[keep:])
        if not 7 <= len(digits) <= 15:
            return None
        return text[:keep] + _refill(text[keep:], f"{self.permute(int(digits), 10 ** len(digits), 'phone'):0{len(digits)}d}")

    def replace(self, text: str | None) -> tuple[str | None, list[int]]:
        """``text`` with pseudonyms, and how many values of each of :data:`KINDS` were replaced."""
        counts = dict.fromkeys(KINDS, 0)
        if not text:
            return text, list(counts.values())

        def counted(kind: str, new: Callable[[re.Match], str]) -> Callable[[re.Match], str]:
            def swap(match: re.Match) -> str:
                out = new(match)
                counts[kind] += out != match[0]
                return out
            return swap

        def numbers(text: str) -> str:
            parts, done, at = [], 0, 0
            while match := NUMBERS.search(text, at):
                at = match.end()
                for kind, start, stop in _readings(match, next(k for k in KINDS if match.groupdict().get(k))):
                    new = getattr(self, kind)(text[start:stop])
                    if new is not None:
                        counts[kind] += 1
                        parts += [text[done:start], new]
                        done = at = stop
                        break
            return "".join([*parts, text[done:]])

        if re.search(r"\d", text):
            text = numbers(text)
            text = SECRET.sub(counted("secret", self.secret), text) if re.search(r"[=:]", text) else text
        if "AKIA" in text or "ASIA" in text:
            text = ACCESS_KEY.sub(counted("secret", lambda m: m[1] + self._characters(m[2], "access key")), text)
        if "@" in text:
            text = EMAIL.sub(counted("email", self.email), text)
        return text, list(counts.values())


def pseudonymised(text: Column, key: bytes) -> Column:
    """A struct of the text with pseudonyms and the number of values replaced, by kind.

    Null texts stay null, empty and clean ones stay as they are, with zero counts.
    """

    @F.pandas_udf("text string, " + ", ".join(f"{kind} int" for kind in KINDS))
    def replaced(texts: pd.Series) -> pd.DataFrame:
        pseudonyms = Pseudonyms(key)
        done = [pseudonyms.replace(t) for t in texts]
        out = pd.DataFrame([counts for _, counts in done], columns=list(KINDS), dtype="int32")
        out.insert(0, "text", pd.Series([t for t, _ in done], dtype=object))
        return out

    return replaced(text.cast("string"))


def session_key(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.backlogkit.pseudonymKey``; without one, a new random key for this run."""
    key = spark.conf.get("spark.backlogkit.pseudonymKey", None)
    return key.encode() if key else secrets.token_bytes(32)


def without_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all other columns stay as they are."""
    return docs.withColumn("text", pseudonymised(F.col("text"), key)["text"])


def pseudonymise_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and how many values of each kind were."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.select("doc_id", pseudonymised(F.col("text"), session_key(spark)).alias("new")).select("doc_id", "new.*")
