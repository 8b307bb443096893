"""Personal data replaced by made-up values of the same kind, with DataFrame functions only.

E-mail addresses, phone and social security numbers, payment cards, bank accounts (IBAN), IP
addresses and names get a surrogate that depends on a secret key and the value alone: the same
person or number reads the same everywhere, in any notation.  A name is known by a title before
it, and is then replaced wherever the text has it again.  Surrogates keep the script, letter case and punctuation of
the original, the gender that a title tells, and valid check digits.  Values whose surrogate is
taken by another value, or is itself a real value of the texts, get the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import materialize
from tallyspark.sources.tables import read_table

FEMALE = r"Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|Г-жа"
MALE = r"Mr|Herr|Monsieur|Señor|Sr|Г-н"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
CARD = r"\d(?:[ -]?\d){12,18}(?!\d)"
# Groups of digits that may begin with a card and go on with other numbers, such as its expiry date.
CARD_GROUPS = r"\d{4,19}(?:[ -]\d{4,15}){0,3}(?:[ -]\d{1,3})?(?!\d)"
# Digits without blanks are one number, of which no part is a phone number.
NUMBER = r"\d(?:-?\d){12,18}(?!\d)"
SOCIAL_SECURITY = r"\d{3}-\d{2}-\d{4}(?!-?\d)"
PHONE = SOCIAL_SECURITY + r"|0\d{2,4} \d{3,4} \d{3,4}(?! ?\d)|(?:\+?\d{1,3}[ .-])?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3,4}[ .-]?\d{3,4}(?!\d)|\+(?=\d(?:[ .-]?\d){6})\d{1,3}(?:[ .-]?\d{1,4}){3,5}(?!\d)|(?:\d{1,3}[ .-])?\d{3} \d{3}[ .-]\d{4}(?!\d)"
ADDRESS = rf"(?<![Vv]ersion ){OCTET}(?:\.{OCTET}){{3}}(?![\d.]*\d)"
HEX = "[0-9A-Fa-f]"
# Eight groups, or fewer with a double colon.
ADDRESS_V6 = rf"(?={HEX}*+[:\dA-Fa-f]*\d)(?=(?:{HEX}{{1,4}}:){{7}}|[:\dA-Fa-f]*::){HEX}{{1,4}}(?:::?{HEX}{{1,4}}){{1,7}}(?![\p{{L}}\p{{N}}:])"
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
WORD = r"\p{Lu}(?:\p{L}++(?:['-]\p{L}{2,}+)*+|(?:['-]\p{L}{2,}+)++)"
TITLE = rf"(?:(?:{FEMALE}|{MALE}|Dr|Prof)\.?|(?:MRS|MS|MISS|MR|DR|PROF)\.)"
NAME = rf"{TITLE} {WORD}(?: {WORD})?"
START = r"(?<![\p{L}\p{N}._%+-])"
# Texts without any of these or of "@" and "::" hold no entity and aren't searched further: numbers, seven groups of an
# IPv6 address, and a title before a capital letter.  Each starts with the character that rules out most places, so
# searching for one after the other costs less than trying all of them at every character.
HINTS = (
    r"\d(?:\d\d|\.\d|(?:[ -]?\d){12}|(?<=\+\d))",
    rf":(?<={HEX}:)(?:{HEX}{{1,4}}:){{6}}",
    rf" (?=\p{{Lu}})(?<={TITLE} )",
)

LATIN = ("bcdfghklmnprstvz", "aeiou", "abcdefghijklmnopqrstuvwxyz")
CYRILLIC = ("бвгдзклмнпрстфхц", "аеиоу", "абвгдежзиклмнопрстуфхцчшэюя")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pick(letters: str, *parts: str) -> str:
    """SQL for one of ``letters``, chosen by the hash of ``parts``."""
    return f"substr({_text(letters)}, CAST(pmod(xxhash64({', '.join(parts)}), {len(letters)}) AS INT) + 1, 1)"


def _check_value(place: str, first: str) -> str:
    """SQL for what the digit of ``ds`` at ``place`` from the right adds to a card's checksum;
    ``first`` is the place, seen from the check digit, of the last digit."""
    values = "array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
    return f"element_at({values}, 1 + 10 * (({place} + {first}) % 2) + CAST(substr(ds, -{place}, 1) AS INT))"


def _is_card(value: str) -> str:
    """SQL for whether the digits of ``value`` are as many as a card has and pass its checksum."""
    luhn = f"aggregate(sequence(1, length(ds)), 0, (t, i) -> t + {_check_value('i', '1')})"
    return f"transform(array(regexp_replace({value}, '[^0-9]', '')), ds -> length(ds) BETWEEN 13 AND 19 AND {luhn} % 10 = 0)[0]"


def _entity(text: str) -> str:
    """SQL for the pattern of the entities in ``text``, which names the text's valid cards.

    A card is the longest valid part of a run of digits that begins and ends with a group, and
    between such cards any run that is valid as a whole."""
    groups = f"regexp_extract_all({text}, {_text(f'{START}(?=({CARD_GROUPS}))')}, 1)"
    ends = "filter(sequence(13, greatest(length(g), 13)), i -> substr(g, i, 1) RLIKE '[0-9]' AND substr(g, i + 1, 1) IN ('', ' ', '-'))"
    parts = f"array_distinct(flatten(transform({groups}, g -> transform({ends}, i -> left(g, i)))))"
    named = lambda cards: f"array_join(transform(array_sort(filter({cards}, c -> {_is_card('c')}), (a, b) -> length(b) - length(a)), c -> concat(c, '(?![0-9])|')), '')"
    rest = f"regexp_replace({text}, concat({_text(f'{START}(?:')}, p, '(?!))'), '#')"
    whole = f"array_distinct(regexp_extract_all({rest}, {_text(START + CARD)}, 0))"
    found = f"IF({text} RLIKE {_text(CARD)}, transform(array({named(parts)}), p -> concat(p, {named(whole)}))[0], '')"
    other = _text(f"{NUMBER}|{PHONE}|{NAME}")
    again = f"IF({text} RLIKE {_text(START + NAME)}, {_text(f'|{WORD})')}, ')')"  # any word may be a name that has a title elsewhere
    apart = f"IF(f = '', {other}, replace({other}, '[ .-]', concat('(?! (?:', f, '(?!)))[ .-]')))"  # no phone number runs into a card
    return f"transform(array({found}), f -> concat({_text(f'{START}(?:{EMAIL}|{ADDRESS}|{ADDRESS_V6}|{ACCOUNT}|')}, f, {apart}, {again}))[0]"


def _remainder(value: str) -> str:
    """SQL for the remainder by 97 of ``value``, in which a letter stands for a number from 10 to 35."""
    add = "IF(substr(z, i, 1) RLIKE '[0-9]', t * 10 + ascii(substr(z, i, 1)) - 48, t * 100 + ascii(substr(z, i, 1)) - 55)"
    return f"transform(array({value}), z -> aggregate(sequence(1, length(z)), 0, (t, i) -> ({add}) % 97))[0]"


def _has_hint(text: str) -> str:
    """SQL for whether ``text`` may hold an entity."""
    return f"({' OR '.join([f'contains({text}, {_text(part)})' for part in ('@', '::')] + [f'{text} RLIKE {_text(hint)}' for hint in HINTS])})"


def _names(text: str) -> str:
    """SQL for the names that have a title in ``text``: last names, and first names by the gender
    that a title tells."""
    titled = f"IF({_has_hint(text)}, regexp_extract_all({text}, {_text(START + NAME)}, 0), array())"
    first = lambda test: f"array_distinct(transform(filter(ts, t -> size(split(t, ' ')) = 3 AND {test}), t -> initcap(split(t, ' ')[1])))"
    women, men = (first(f"t RLIKE {_text(f'^(?:{titles})[. ]')}") for titles in (f"{FEMALE}|MRS|MS|MISS", f"{MALE}|MR"))
    last = "array_distinct(transform(ts, t -> initcap(element_at(split(t, ' '), -1))))"
    return f"transform(array({titled}), ts -> struct({last} AS surname, {women} AS woman, {men} AS man, {first('true')} AS person))[0]"


def _name_kind(word: str, names: str) -> str:
    """SQL for what the name ``word`` is in a text with ``names``; null if it is none of them."""
    return "CASE " + " ".join(f"WHEN array_contains({names}.{kind}, initcap({word})) THEN '{kind}'" for kind in ("surname", "woman", "man", "person")) + " END"


def _kind(value: str, names: str) -> str:
    """SQL for the kind of an entity; null for long numbers that are no cards and words that are no names."""
    account = f"regexp_replace({value}, ' ', '')"
    return f"""CASE WHEN {value} RLIKE {_text(f'^{WORD}$')} AND {_name_kind(value, names)} IS NOT NULL THEN 'name'
        WHEN {value} LIKE '%@%' THEN 'email' WHEN {value} RLIKE {_text('^' + ADDRESS + '$')} THEN 'address'
        WHEN {value} RLIKE {_text(f'^{ADDRESS_V6}$')} THEN 'address6'
        WHEN {value} RLIKE {_text(f'^{ACCOUNT}$')} THEN IF({_remainder(f"concat(substr({account}, 5), left({account}, 4))")} = 1, 'account', NULL)
        WHEN {value} RLIKE {_text('^' + CARD + '$')} AND {_is_card(value)} THEN 'card' WHEN {value} RLIKE {_text('^' + NUMBER + '$')} THEN NULL
        WHEN {value} RLIKE '^[+(0-9]' THEN 'phone' WHEN {value} RLIKE {_text(f'^{TITLE} ')} THEN 'name' END"""


def _name_words(value: str) -> str:
    return f"IF({value} RLIKE {_text(f'^{TITLE} ')}, slice(split({value}, ' '), 2, 2), array({value}))"


def _atoms(value: str, kind: str, names: str) -> str:
    """SQL for the parts of an entity that get surrogates of their own, as ``kind:value``: the
    words of a name, else the value without its notation."""
    plain = f"CASE WHEN {kind} IN ('card', 'phone') THEN regexp_replace({value}, '[^0-9]', '') WHEN {kind} = 'account' THEN regexp_replace({value}, ' ', '') ELSE lower({value}) END"
    name = f"transform({_name_words(value)}, w -> concat({_name_kind('w', names)}, ':', initcap(w)))"
    return f"CASE WHEN {kind} IS NULL THEN array() WHEN {kind} = 'name' THEN {name} ELSE array(concat({kind}, ':', {plain})) END"


def _surrogate(atom: str, key: str, attempt: str) -> str:
    """SQL for the surrogate of an atom, without its kind."""
    seed = f"sha2(concat_ws('|', {_text(key)}, {atom}, {attempt}), 256)"
    value, kind = "substr(s.a, instr(s.a, ':') + 1)", "substring_index(s.a, ':', 1)"
    chars = f"transform(sequence(1, greatest(length({value}), 1)), i -> struct(i AS i, substr({value}, i, 1) AS c))"
    digits = f"array_join(transform({chars}, x -> IF(x.i = 1, x.c, {_pick('0123456789', 's.h', 'x.i')})), '')"
    total = f"aggregate(sequence(1, length(ds)), 0, (t, i) -> t + {_check_value('i', '0')})"
    card = f"transform(array(left({digits}, length({value}) - 1)), ds -> concat(ds, (10 - {total} % 10) % 10))[0]"
    last_dot = f"length({value}) - length(substring_index({value}, '.', -1))"
    letter = f"CASE WHEN x.i > {last_dot} THEN x.c WHEN x.c RLIKE '[0-9]' THEN {_pick('0123456789', 's.h', 'x.i')} WHEN x.c RLIKE '\\\\p{{IsCyrillic}}' THEN {_pick(CYRILLIC[2], 's.h', 'x.i')} WHEN x.c RLIKE '\\\\p{{L}}' THEN {_pick(LATIN[2], 's.h', 'x.i')} ELSE x.c END"
    address = "concat_ws('.', " + ", ".join(f"CAST(1 + pmod(xxhash64(s.h, {k}), 254) AS STRING)" for k in range(4)) + ")"

    address6 = f"array_join(transform({chars}, x -> IF(x.c = ':', x.c, {_pick('123456789abcdef', 's.h', 'x.i')})), '')"
    own = f"array_join(transform(slice({chars}, 5, 40), x -> IF(x.c RLIKE '[0-9]', {_pick('0123456789', 's.h', 'x.i')}, x.c)), '')"
    check = _remainder(f"concat(b, left({value}, 2), '00')")
    account = f"transform(array({own}), b -> concat(left({value}, 2), lpad(CAST(98 - {check} AS STRING), 2, '0'), b))[0]"

    def name(script: tuple[str, str, str]) -> str:
        syllables = lambda n: ", ".join(_pick(script[k % 2], "s.h", str(k)) for k in range(2 * n))
        female, male = ("а", "н") if script is CYRILLIC else ("a", "n")
        return f"initcap(CASE {kind} WHEN 'woman' THEN concat({syllables(2)}, {_pick(script[0], 's.h', '9')}, '{female}') WHEN 'man' THEN concat({syllables(3)}, '{male}') ELSE concat({syllables(4)}) END)"

    body = f"""CASE {kind} WHEN 'email' THEN array_join(transform({chars}, x -> {letter}), '') WHEN 'card' THEN {card}
        WHEN 'phone' THEN {digits} WHEN 'address' THEN {address} WHEN 'address6' THEN {address6} WHEN 'account' THEN {account} ELSE IF({value} RLIKE '\\\\p{{IsCyrillic}}', {name(CYRILLIC)}, {name(LATIN)}) END"""
    return f"transform(array(struct({atom} AS a, {seed} AS h)), s -> {body})[0]"


def _replace(entity: str, names: str, key: str, attempts: str) -> str:
    """SQL for an entity with its atoms replaced, in its own notation."""
    attempt = lambda atom: f"coalesce(try_element_at({attempts}, {atom}), 0)"
    atoms = f"transform({_atoms('e', 'k', names)}, t -> {_surrogate('t', key, attempt('t'))})"
    nth = "length(regexp_replace(substr(e, 1, i), '[^0-9]', ''))"
    digits = f"array_join(transform(sequence(1, length(e)), i -> IF(substr(e, i, 1) RLIKE '[0-9]', substr(r[0], {nth}, 1), substr(e, i, 1))), '')"
    spaced = "array_join(transform(sequence(1, length(e)), i -> IF(substr(e, i, 1) = ' ', ' ', substr(r[0], length(regexp_replace(substr(e, 1, i), ' ', '')), 1))), '')"
    words = f"array_join(zip_with({_name_words('e')}, r, (w, x) -> IF(w = upper(w), upper(x), x)), ' ')"
    cased = "array_join(transform(sequence(1, length(e)), i -> IF(substr(e, i, 1) != lower(substr(e, i, 1)), upper(substr(r[0], i, 1)), substr(r[0], i, 1))), '')"
    body = f"""CASE WHEN k IS NULL THEN e WHEN k IN ('card', 'phone') THEN {digits} WHEN k IN ('email', 'address6') THEN {cased}
        WHEN k = 'address' THEN r[0] WHEN k = 'account' THEN {spaced} ELSE concat(IF(e RLIKE {_text(f'^{TITLE} ')}, concat(split(e, ' ')[0], ' '), ''), {words}) END"""
    return f"transform(array({entity}), e -> transform(array({_kind('e', names)}), k -> transform(array({atoms}), r -> {body})[0])[0])[0]"


def _entities(text: str) -> str:
    return f"IF({_has_hint(text)}, regexp_extract_all({text}, {_entity(text)}, 0), array())"


def _doc_atoms(docs: DataFrame) -> DataFrame:
    of_entity = f"transform(array({_kind('e', 'n')}), k -> {_atoms('e', 'k', 'n')})[0]"
    atoms = f"transform(array({_entities('text')}), es -> IF(size(es) = 0, array(), transform(array({_names('text')}), n -> array_distinct(flatten(transform(es, e -> {of_entity}))))[0]))[0]"
    return docs.select("doc_id", F.explode(F.expr(atoms)).alias("atom"))


def taken_attempts(atoms: DataFrame, key: str) -> DataFrame:
    """``atom, attempt`` for the distinct ``atom`` rows whose first surrogates collide.

    Each pass moves every value but the smallest of those that share a surrogate, and all whose
    surrogate is a real value, to their next surrogate, until all differ.
    """
    state = materialize(atoms.select("atom", F.lit(0).alias("attempt")), "surrogates")
    while True:
        named = state.select("*", F.expr(f"concat(substring_index(atom, ':', 1), ':', {_surrogate('atom', key, 'attempt')})").alias("to"))
        named = materialize(named, "surrogates")
        first = materialize(named.groupBy("to").agg(F.min(F.struct(-F.col("attempt"), "atom")).alias("first"), F.count("*").alias("n")).where("n > 1"), "shared-surrogates")
        real = named.select(F.col("atom").alias("to"), F.lit(True).alias("real"))
        moves = (
            named.join(first, "to", "left").join(real, "to", "left")
            .select("atom", "attempt", (F.coalesce("real", F.lit(False)) | (F.coalesce(F.col("first.atom"), "atom") != F.col("atom"))).alias("moved"))
        )
        state = materialize(moves.select("atom", (F.col("attempt") + F.col("moved").cast("int")).alias("attempt"), "moved"), "surrogates")
        if not state.where("moved").limit(1).count():
            return state.where("attempt > 0").select("atom", "attempt")
        state = state.drop("moved")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, for the secret ``key``.

    Other columns stay as they are, whatever their names; null and empty texts too.  Repeated
    rows stay repeated, and an empty table stays empty.
    """
    taken = taken_attempts(_doc_atoms(docs).select("atom").distinct(), key)
    rows, attempts = docs, "CAST(map() AS MAP<STRING, INT>)"
    if taken.limit(1).count():
        attempts = "_attempts" + "_" * max(map(len, docs.columns))  # longer than any other name
        moved = _doc_atoms(docs).distinct().join(taken, "atom").groupBy(F.col("doc_id").alias("_moved_id"))
        moved = materialize(moved.agg(F.map_from_entries(F.collect_list(F.struct("atom", "attempt"))).alias(attempts)), "moved-surrogates")
        rows = docs.join(moved, docs["doc_id"].eqNullSafe(moved["_moved_id"]), "left")
    replaced = _replace("x", "n", key, attempts)
    joined = f"array_join(zip_with(split(text, {_entity('text')}), es, (p, x) -> concat(p, IF(x IS NULL, '', {replaced}))), '')"
    text = f"IF(text IS NULL, NULL, transform(array({_entities('text')}), es -> IF(size(es) = 0, text, transform(array({_names('text')}), n -> {joined})[0]))[0])"
    return rows.select(*(F.expr(text).alias(c) if c == "text" else docs[c] for c in docs.columns))


def run_replace_personal_data(spark: SparkSession, folder: str, key: str = "change-this-key") -> DataFrame:
    """Every document under ``folder`` with its personal data replaced."""
    return replace_personal_data(read_table(spark, folder, "documents"), key)
