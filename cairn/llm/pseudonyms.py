"""Replace personal data with pseudonyms of the same format.

Numbers are validated (check digits, ranges, calendar) and then permuted within all valid
values of their format by a keyed Feistel network.  Equal values get equal pseudonyms in
every document, so records stay linked, and whoever holds the key can turn them back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cairn.llm.frames import need, python_ready, with_fields
from cairn.llm.spans import slices

ROUNDS = 8
#: Longer strings are permuted in blocks of so many characters, which the masks cover in full.
BLOCK = 64
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1), dt.date(2099, 12, 31)
#: Characters that stand for each other in names and codes.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")


class Permuter:
    """Keyed permutations of the numbers from 0 to ``size - 1``, and of strings letter class by letter class."""

    def __init__(self, key: str, backwards: bool = False) -> None:
        self.key, self.backwards = hashlib.blake2b(key.encode()).digest()[:32], backwards

    def mask(self, kind: str, turn: int, half: int) -> int:
        said = f"{kind}:{turn}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(said, key=self.key, digest_size=48).digest())

    def number(self, value: int, size: int, kind: str) -> int:
        """The partner of ``value``.  The two halves of the network may reach a little beyond
        ``size``; such results go through it again until they are inside."""
        left_size = isqrt(size - 1) + 1
        right_size = -(-size // left_size)
        sign = -1 if self.backwards else 1
        while True:
            left, right = divmod(value, right_size)
            for turn in range(ROUNDS)[::sign]:
                if turn % 2:
                    left = (left + sign * self.mask(kind, turn, right)) % left_size
                else:
                    right = (right + sign * self.mask(kind, turn, left)) % right_size
            value = left * right_size + right
            if value < size:
                return value

    def string(self, text: str, kind: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
        """Permute among all strings with letters of the same classes at the same places."""
        if len(text) > BLOCK:
            return "".join(self.string(text[i:i + BLOCK], f"{kind}:{i}" if i else kind, alphabets) for i in range(0, len(text), BLOCK))
        classes = [next((a for a in alphabets if c in a), None) for c in text]
        value, size = 0, 1
        for c, a in zip(text, classes):
            if a:
                value, size = value * len(a) + a.index(c), size * len(a)
        if size == 1:
            return text
        value, out = self.number(value, size, f"{kind}:{[a and len(a) for a in classes]}"), []
        for c, a in zip(reversed(text), reversed(classes)):
            if a:
                value, digit = divmod(value, len(a))
                c = a[digit]
            out.append(c)
        return "".join(reversed(out))


def alike(step: Callable, value, trait: Callable):
    """Permute ``value`` by ``step`` among the values with the same ``trait``: again and again until it is back."""
    wanted, value = trait(value), step(value)
    while trait(value) != wanted:
        value = step(value)
    return value


def luhn_digit(digits: str) -> str:
    """The check digit that belongs behind ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


#: Country codes of telephone numbers with one and with two digits; all others have three.
SHORT_CODES = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")
#: A North American number behind its country code.
AMERICAN = re.compile(r"[2-9]\d{2}[2-9]\d{6}")
#: How many characters the IBANs of a country have.
IBAN_LENGTHS = {country: int(size) for size, countries in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FO,GL,NL 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,TL "
    "24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HU,LB,PL,SV 29:BR,EG,PS,QA,UA "
    "30:JO,KW,MU 31:MT,SC 32:LC").split()) for country in countries.split(",")}


def refill(shape: str, digits: str) -> str:
    """Put new digits in the places of the old ones."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def card(found: re.Match, permute: Permuter) -> str | None:
    digits = re.sub(r"\D", "", found[0])
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = permute.string(digits[:-1], "card")
    return refill(found[0], body + luhn_digit(body))


def phone(found: re.Match, permute: Permuter) -> str | None:
    """The digits behind the country code are permuted without their spacing, so every spelling of a number
    gets the same digits; numbers without a country code are North American."""
    digits = re.sub(r"\D", "", found[0])
    if found[0][0] != "+":
        digits = "1" + digits
    if not 8 <= len(digits) <= 15 or found[0][0] != "+" and not AMERICAN.fullmatch(digits, 1):
        return None
    short = SHORT_CODES.match(digits)
    code = digits[:short.end() if short else 3]
    new = alike(lambda d: permute.string(d, f"phone {code}", ALPHABETS[:1]), digits[len(code):], lambda d: bool(AMERICAN.fullmatch(d)))
    return refill(found[0], code + new if found[0][0] == "+" else new)


def address(found: re.Match, permute: Permuter) -> str | None:
    parts = [int(p) for p in found[0].split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in found[0].split(".")):
        return None
    return ".".join(map(str, permute.number(int.from_bytes(bytes(parts)), 1 << 32, "address").to_bytes(4)))


def email(found: re.Match, permute: Permuter) -> str:
    name, _, domain = found[0].partition("@")
    return f"{permute.string(name, 'email')}@{domain}"


def secret(found: re.Match, permute: Permuter) -> str | None:
    """A quoted value counts as a secret, any other only if it mixes letters and digits and is no piece of code."""
    value = found["value"]
    mixed = lambda v: bool(re.search(r"\d", v) and re.search(r"[^\W\d_]", v) and not CODE.search(v))
    if not found["quote"] and not mixed(value):
        return None
    hexadecimal = lambda v: bool(re.fullmatch("[0-9a-f]+", v))
    classes = (ALPHABETS[0] + "abcdef",) if hexadecimal(value) else ALPHABETS
    new = alike(lambda v: permute.string(v, "secret", classes), value, lambda v: (mixed(v), hexadecimal(v)))
    return found[0][:found.start("value") - found.start()] + new + found[0][found.end("value") - found.start():]


def social(found: re.Match, permute: Permuter) -> str | None:
    area, group, serial = map(int, found[0].split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    place, serial = divmod(permute.number(place, 898 * 99 * 9999, "social"), 9999)
    area, group = divmod(place, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def iban(found: re.Match, permute: Permuter) -> str | None:
    shape, rest = found[0], ""
    if " " in shape:  # the next word may look like one more group
        places = [i for i, c in enumerate(shape) if c != " "]
        size = IBAN_LENGTHS.get(shape[:2], len(places))
        if size > len(places):
            return None
        shape, rest = shape[:places[size - 1] + 1], shape[places[size - 1] + 1:]
    code = shape.replace(" ", "")
    if rest[:1].strip() or iban_rest(code) != 1:
        return None
    body = permute.string(code[4:], "iban")
    new = iter(f"{code[:2]}{98 - iban_rest(code[:2] + '00' + body):02d}{body}")
    return "".join(c if c == " " else next(new) for c in shape) + rest


def date(found: re.Match, permute: Permuter) -> str | None:
    """A date keeps its order of day, month and year; with slashes, the month comes first where it cannot be second."""
    text = found[0]
    year_first = text[4] == "-"
    year, month, day = map(int, text.split("-") if year_first else reversed(re.split(r"[./]", text)))
    month_first = text[2] == "/" and month > 12
    if month_first:
        month, day = day, month
    try:
        then = dt.date(year, month, day)
    except ValueError:
        return None
    if not FIRST_DAY <= then <= LAST_DAY:
        return None
    count = (LAST_DAY - FIRST_DAY).days + 1
    then = alike(lambda d: FIRST_DAY + dt.timedelta(permute.number((d - FIRST_DAY).days, count, "date")), then, lambda d: d.day > 12)
    if year_first:
        return then.isoformat()
    first, second = (then.month, then.day) if month_first else (then.day, then.month)
    return f"{first:02d}{text[2]}{second:02d}{text[5]}{then.year:04d}"


#: Calls, indexes and attribute names of plain words, which are no secrets.
CODE = re.compile(r"[(\[{]|^[^\W\d]+\d*(?:\.[^\W\d]+\d*)+$")

#: What each kind looks like and how it is replaced; the first that fits at a place counts.
KINDS: dict[str, tuple[str, Callable[[re.Match, Permuter], str | None]]] = {
    "email": (r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+", email),
    "secret": (r"(?i:\b(?:token|secret|password|passwd|api[_-]?key))[\"']?\s?[=:]\s?(?P<quote>[\"'])?(?P<value>[^\s\"'`<>,;&]{7,}"
               r"(?(quote)[^\s\"'`<>,;&](?=(?P=quote))|[^\s\"'`<>,;&.:!?)\]}]))", secret),
    "phone": (r"(?<![\w+])(?:\+[1-9]\d{0,2}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]?\d{3,4}|\+[1-9]\d{0,2}(?:[ .-]?(?:\(\d{1,4}\)|\d{1,4})){2,6}"
              r"|\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4})(?![\w]|[.-]\d)", phone),
    "iban": (r"\b[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b", iban),
    "date": (r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?:(?=T\d{2}:?\d{2})|(?![\w-]))", date),
    "address": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", address),
    "social": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", social),
    "card": (r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])", card),
}
#: Every kind holds one of these; texts without are left as they are.
HINT = re.compile(r"\d|@|[=:]")
PATTERNS = [(re.compile(pattern), replace) for pattern, replace in KINDS.values()]


def pseudonymize_text(text: str, permute: Permuter) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not HINT.search(text):
        return text, 0
    taken: list[tuple[int, int, str]] = []
    for pattern, replace in PATTERNS:
        for found in pattern.finditer(text):
            start, end = found.span()
            if all(end <= a or start >= b for a, b, _ in taken) and (new := replace(found, permute)) is not None:
                taken.append((start, end, new))
    out, at = [], 0
    for start, end, new in sorted(taken):
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), len(taken)


def pseudonymize(docs: DataFrame, secret_key: str, text: str = "text", count: str = "n_replaced", backwards: bool = False) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``count``, the number of values replaced.

    Covers e-mail names, credentials after a word such as ``token =``, telephone numbers, IBANs,
    dates, IPv4 addresses, US social security numbers and card numbers.  Numbers that fail their
    check are no personal data and stay.  ``backwards`` restores the values, given the same key.
    NULL and empty texts stay as they are with a count of 0; every row is kept.
    """
    need(docs, text)
    python_ready(docs.sparkSession)
    schema = with_fields(docs, **{count: T.LongType()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permuter(secret_key, backwards)
        for batch in slices(batches, text):
            done = [(None, 0) if t is None else pseudonymize_text(t, permute) for t in batch.column(text).to_pylist()]
            new = {text: pa.array([t for t, _ in done], pa.string()), count: pa.array([n for _, n in done], pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in schema.names], names=schema.names)

    return docs.mapInArrow(run, schema)
