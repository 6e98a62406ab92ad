"""Replace personal data and secrets by surrogates of the same kind and form.

A surrogate comes from a keyed permutation of all values of the same form. So an entity gets the
same surrogate wherever it stands, in any document and on any machine, and two entities never
share one: no table of replacements is needed. The permutations have no fixed points, so nothing
is replaced by itself. Within a text, a surrogate that equals another original or surrogate of that
text would mix up two entities; such a surrogate is drawn anew from the next permutation. Where a text
uses up nearly all values of a form, the surrogate gets a number at its end.

A person is found by a title or a listed given name. Where a part of that name stands alone in the
same text, it is replaced by the same part of the surrogate.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import with_text_columns

# Characters are exchanged within their group, so that names stay pronounceable in their script.
GROUPS = [
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àâäáãåèéêëìíîïòóôõöùúûü", "ÀÂÄÁÃÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αειουω", "βγδζθκλμνξπρστφχψ", "ΑΕΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
HEX = ["0123456789abcdef"]
CAPITAL_HEX = ["0123456789ABCDEF"]
CODE = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"]

# Given names by script and gender. A surrogate comes from the same list.
GIVEN_NAMES = [
    "James John Robert Michael William David Richard Thomas Charles Daniel Paul Mark George Peter Hans Karl Jean Pierre Juan Carlos".split(),
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Sarah Karen Nancy Lisa Anna Emma Laura Julia Claire Marie Sophie Carmen Lucia".split(),
    "Иван Пётр Сергей Алексей Дмитрий Николай Андрей Михаил".split(),
    "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
]
MALE_TITLES = "Mr Herr Monsieur Señor Sir".split()
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Señora".split()
OTHER_TITLES = "Dr Prof".split()
KEY_SETTING = "kestrel.surrogate.key"


class Kind(NamedTuple):
    """What to look for, and how to make a surrogate of what was found."""

    name: str
    pattern: str
    replace: Callable[[str, bytes], str]


def _numbers(key: bytes, text: str, below: int) -> int:
    size = below.bit_length() // 8 + 9
    return int.from_bytes(hashlib.shake_256(hmac.digest(key, text.encode(), "sha256")).digest(size)) % below


def _shuffled(value: int, left: int, right: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``left * right``, or its inverse."""
    a, b = divmod(value, right)
    sign = -1 if back else 1
    for turn in (range(5, -1, -1) if back else range(6)):
        if turn % 2:
            b = (b + sign * _numbers(key, f"{turn}:{a}", right)) % right
        else:
            a = (a + sign * _numbers(key, f"{turn}:{b}", left)) % left
    return a * right + b


def permute(text: str, key: bytes, groups: list[str] = GROUPS) -> str:
    """Exchange the characters of ``text`` that are in a group; never returns the same text if there are any.

    For texts of one form this is one-to-one: different texts give different results.
    """
    where = [(place, group) for place, character in enumerate(text) for group in groups if character in group]
    if not where:
        return text
    form = "".join(str(groups.index(group)) + "," for _, group in where) + re.sub(r"\w", "", text)
    key = hmac.digest(key, form.encode(), "sha256")
    half, sizes = len(where) // 2, [1, 1]
    value = 0
    for count, (place, group) in enumerate(where):
        value = value * len(group) + group.index(text[place])
        sizes[count >= half] *= len(group)
    # Shuffle, step to the next number, shuffle back: a permutation that moves every number.
    value = _shuffled((_shuffled(value, *sizes, key) + 1) % (sizes[0] * sizes[1]), *sizes, key, back=True)
    result = list(text)
    for place, group in reversed(where):
        value, digit = divmod(value, len(group))
        result[place] = group[digit]
    return "".join(result)


def _email(text: str, key: bytes) -> str:
    """Mailboxes stay in domains reserved for examples."""
    box, domain = text.rsplit("@", 1)
    reserved = re.search(r"(^|\.)example\.(com|net|org)$", domain)
    if reserved:
        head = domain[:reserved.start()]
        return permute(f"{box}@{head}", key) + domain[reserved.start():]
    return permute(text, key) + ".example"


def _check_digit(digits: str) -> int:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        double = int(digit) * (1 + (place % 2 == 0))
        total += double - 9 * (double > 9)
    return -total % 10


def _card_in(text: str) -> str:
    """The longest card number that ``text`` starts with and that ends where a group of digits ends, or nothing.

    A security code or a date often follows a card number. A number with a wrong check digit is no card.
    """
    for end in reversed([group.end() for group in re.finditer(r"\d+", text)]):
        digits = re.sub(r"\D", "", text[:end])
        if len(digits) >= 13 and int(digits[-1]) == _check_digit(digits[:-1]):
            return text[:end]
    return ""


def _card(text: str, key: bytes) -> str:
    """Keeps the issuer's first digit and the grouping."""
    digits = re.sub(r"\D", "", text)
    body = digits[0] + permute(digits[1:-1], key)
    new = iter(body + str(_check_digit(body)))
    return re.sub(r"\d", lambda _: next(new), text)


def _address(text: str, key: bytes) -> str:
    octets = [int(part) for part in text.split(".")]
    value = int.from_bytes(bytes(octets))
    value = _shuffled((_shuffled(value, 1 << 16, 1 << 16, key) + 1) % (1 << 32), 1 << 16, 1 << 16, key, back=True)
    return ".".join(str(part) for part in value.to_bytes(4))


def _account(text: str, key: bytes) -> str:
    """Keeps the country and the grouping; the check digits fit again."""
    letters = text.replace(" ", "")
    body = permute(letters[4:], key)
    new = iter(f"{letters[:2]}{98 - _remainder(letters[:2] + '00' + body):02d}{body}")
    return re.sub(r"\w", lambda _: next(new), text)


def _remainder(account: str) -> int:
    """What an international account number leaves when divided by 97; 1 if it is valid."""
    return int("".join(str(int(character, 36)) for character in account[4:] + account[:4])) % 97


def _is_address(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text)) and re.search(r"\d", text) is not None
    except ValueError:
        return False


def _key_block(text: str, key: bytes) -> str:
    """The lines between the first and the last are exchanged, each by itself."""
    first, *lines, last = text.split("\n")
    return "\n".join([first, *(permute(line, key) for line in lines), last])


def _after(prefix: str, groups: list[str]) -> Callable[[str, bytes], str]:
    """Permute what follows ``prefix``, a pattern."""

    def replace(text: str, key: bytes) -> str:
        at = re.match(prefix, text).end()
        return text[:at] + permute(text[at:], key, groups)

    return replace


def _secret(text: str, key: bytes) -> str:
    at = re.match(r"[^=:]+[=:]\s*[\"']?", text).end()
    groups = next((hexadecimal for hexadecimal in (HEX, CAPITAL_HEX) if set(text[at:]) <= set(hexadecimal[0])), GROUPS)
    return text[:at] + permute(text[at:], key, groups)


def _person(text: str, key: bytes) -> str:
    """Title and gender stay; a listed given name becomes another of its list, other names change by letter."""
    title, *names = re.split(r"(?<=[\s.])(?=\w)", text) if re.match("|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES), text) else ["", text]
    words = re.split(r"(\s+)", "".join(names))
    for k in range(0, len(words), 2):
        known = next((group for group in GIVEN_NAMES if words[k] in group), None)
        if known:
            words[k] = known[(known.index(words[k]) + 1 + _numbers(key, "given", len(known) - 1)) % len(known)]
        else:
            words[k] = permute(words[k], key)
    return title + "".join(words)


_UPPER = "A-ZÀ-ÖØ-ÞА-ЯΑ-Ω"
_NAME = rf"[{_UPPER}][^\W\d_]+(?:-[{_UPPER}][^\W\d_]+)*"
# Names of settings often go on before these words (DB_PASSWORD), so they may start inside a name.
_SECRET = r"(?i:passw(?:or)?d|token|secret(?:[_-]?(?:access[_-]?)?key)?|api[_-]?key)"
KINDS = [
    Kind("email", r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+", _email),
    Kind("key", r"\bAKIA[0-9A-Z]{16}\b", _after("AKIA", CODE)),
    Kind("secret", _SECRET + r"[\"']?\s*[=:]\s*(?:\"[^\"\s]{6,}|'[^'\s]{6,}|[^\s\"']{6,})", _secret),
    Kind("block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----\n[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", _key_block),
    Kind("bearer", r"\bBearer [\w.~+/-]{16,}=*", _after("Bearer ", GROUPS)),
    Kind("repository", r"\bgh[a-z]_[A-Za-z0-9]{20,}\b", _after("gh[a-z]_", GROUPS)),
    Kind("account", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    Kind("long_address", r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])", lambda text, key: permute(text, key, HEX if text.islower() else CAPITAL_HEX)),
    Kind("address", r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)", _address),
    Kind("card", r"(?<![\w.+-])[2-6](?:[ -]?\d){12,18}(?![\w-])", _card),
    Kind("identity", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", permute),
    Kind("phone", r"(?<!\w)\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}[-.]\d{3}[-.]\d{4}(?![\w-])"
         r"|(?<![\w.-])0(?:\d{2} \d{4} \d{4}|\d{3} \d{3} \d{4}|\d{4} \d{3} ?\d{3})(?![\w-])",
         _after(r"(\+\d{1,3}(?=[ .(-])|0)?", GROUPS)),
    Kind("person", rf"\b(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.? {_NAME}(?: {_NAME})?|"
                   rf"\b(?:{'|'.join(name for group in GIVEN_NAMES for name in group)}) {_NAME}", _person),
]
_PATTERN, _NO_CARD = (re.compile("|".join(f"(?P<{kind.name}>{kind.pattern})" for kind in KINDS if kind.name != without))
                      for without in ("", "card"))
_VALID = {"account": lambda text: _remainder(text.replace(" ", "")) == 1, "long_address": _is_address}
_BY_NAME = {kind.name: kind for kind in KINDS}
# Texts without any of this hold nothing to replace.
_HINT = r"[0-9]|@|PRIVATE KEY|Bearer|(?i:passw|token|secret|api[_-]?key)|" + "|".join(
    MALE_TITLES + FEMALE_TITLES + OTHER_TITLES + [name for group in GIVEN_NAMES for name in group])


@lru_cache(1 << 16)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """What stands in for an entity everywhere."""
    return _BY_NAME[kind].replace(text, hmac.digest(key, kind.encode(), "sha256"))


def _entities(text: str) -> Iterator[tuple[str, int, str]]:
    """Kind, start and wording of each entity, from left to right."""
    place = 0
    while match := _PATTERN.search(text, place):
        start, entity = match.start(), match.group()
        if match.lastgroup == "card":
            entity = _card_in(entity)
            if not entity:
                # Digits that are no card may be something else, or a card may start at a later group.
                match = _NO_CARD.match(text, start)
                if not match:
                    place = start + 1
                    continue
                entity = match.group()
        valid = _VALID.get(match.lastgroup)
        if valid and not valid(entity):
            # Something else may start inside.
            place = start + 1
            continue
        yield match.lastgroup, start, entity
        place = start + len(entity)


def replace_entities(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with surrogates, and ``kind, start, length, surrogate`` of each entity in it."""
    found = list(_entities(text))
    if not found:
        return text, []
    taken, chosen = {entity for _, _, entity in found}, {}
    replaced, names = [], {}
    for kind, start, entity in found:
        new = chosen.get((kind, entity)) or surrogate(kind, entity, key)
        if new == entity:
            continue
        if (kind, entity) not in chosen:
            turn = 0
            while new in taken:
                turn += 1
                new = surrogate(kind, entity, key + str(turn).encode()) + (f"-{turn}" if turn > 100 else "")
            taken.add(new)
            chosen[kind, entity] = new
        replaced.append((start, entity, kind, new))
        if kind == "person":
            for name, other in zip(entity.split(), new.split()):
                if name != other:
                    names.setdefault(name, other)
    if names:
        replaced = sorted(replaced + _alone(text, names, replaced))
    parts, entities, done = [], [], 0
    for start, entity, kind, new in replaced:
        parts += [text[done:start], new]
        done = start + len(entity)
        entities.append({"kind": kind, "start": start, "length": len(entity), "surrogate": new})
    return "".join([*parts, text[done:]]), entities


def _alone(text: str, names: dict[str, str], replaced: list[tuple[int, str, str, str]]) -> list[tuple[int, str, str, str]]:
    """Mentions of ``names`` outside of the entities that are ``replaced`` already."""
    found, edges = [], [0, *(edge for start, entity, _, _ in replaced for edge in (start, start + len(entity))), len(text)]
    words = re.compile(rf"\b{_NAME}\b")
    for start, end in zip(edges[::2], edges[1::2]):
        found += [(match.start(), match.group(), "person", names[match.group()])
                  for match in words.finditer(text, start, end) if match.group() in names]
    return found


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace entities in ``text`` and add ``entities``, an array of ``kind, start, length, surrogate``.

    ``start`` and ``length`` are characters of the original text. Null texts stay null; they and
    texts without entities have an empty array. Repeated texts get the same surrogates. Who knows ``key``
    can undo the replacement, so it must be secret; an empty one is an error.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    secret = key.encode()

    def replace(texts: pa.Array) -> list[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("surrogate", pa.string())])
        hints = pc.match_substring_regex(texts, _HINT).to_pylist()
        rows = [replace_entities(text, secret) if hint else (text, []) for text, hint in zip(texts.to_pylist(), hints)]
        return [pa.array([text for text, _ in rows], pa.string()), pa.array([found for _, found in rows], pa.list_(kind))]

    changed = with_text_columns(docs, replace, "new_text string, entities array<struct<kind: string, start: long, "
                                               "length: long, surrogate: string>>")
    return changed.selectExpr(
        *("if(text is null, null, new_text) as text" if name == "text" else f"`{name}`"
          for name in docs.columns if name not in ("new_text", "entities")), "entities")


def session_key(spark: SparkSession) -> str:
    """The secret key in the session's setting ``kestrel.surrogate.key``, or a new one that nobody keeps."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def hide_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Documents with surrogates in their texts; columns stay as they are, ``n_chars`` follows the text.

    Null and empty texts stay so, and repeated rows stay equal. Without ``key`` that of :func:`session_key` is used.
    """
    key = session_key(docs.sparkSession) if key is None else key
    others = F.struct(*(f"`{name}`" for name in docs.columns if name != "text"))
    hidden = with_surrogates(docs.select(others.alias("_row"), "text"), key)
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return hidden.select(*(
        new.get(field.name, F.col("_row")[field.name]).cast(field.dataType).alias(field.name) for field in docs.schema))


def anonymous_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates for personal data and secrets."""
    key = session_key(spark) if key is None else key
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_surrogates(docs, key).selectExpr("doc_id", "text", "size(entities) as n_entities", "entities")
