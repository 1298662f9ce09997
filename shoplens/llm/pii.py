"""Personal data replaced by keyed surrogates of the same kind and format.

One value always gets the same surrogate under one key, so mentions of one person or
account still belong together, and different values get different surrogates. In names
this holds for every word: a surname has one surrogate, whatever stands before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import written

TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "г-жа", "госпожа"),
    "male": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н", "господин"),
    "either": ("Dr", "Prof", "Professor", "Professorin", "д-р", "профессор"),
}
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
# National phone numbers: three groups of one separator, or a leading 0 and an area code.
_NATIONAL = "|".join(
    [rf"(?:1{s})?[2-9]\d\d{s}\d{{3}}{s}\d{{4}}" for s in (" ", r"\.", "-")]
    + [rf"0\d(?:{s}\d\d){{4}}" for s in (" ", r"\.", "-")]
    + [r"0\d{1,4}[ /-]\d{3,4}[ -]\d{3,4}", r"0\d{1,4}[ /-]\d{5,8}", r"[2-9]\d\d[2-9]\d{6}"]
)
_TITLES = rf"(?:(?:{_TITLE})\.? ){{1,4}}"
_TITLE_START = rf"^{_TITLES}"
_NAME_WORD = r"\p{Lu}\p{L}*+(?:['’]\p{Lu}\p{L}++)?"
_INITIALS = r"(?:\p{Lu}\.){1,3}(?=[ -]\p{Lu})"
_NAME_PART = f"(?:{_INITIALS}|{_NAME_WORD})"
# A word that may be part of a name mentioned without its title.
_MENTION = rf"(?<![\p{{L}}\p{{N}}]){_NAME_WORD}(?![\p{{L}}\p{{N}}])"
_KEY_STARTS = "AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|AIza|sk_live_|sk-"
_HEX = "[0-9A-Fa-f]{1,4}"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,9}[A-Za-z]{2,63}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])",
    # Access keys of common services, known by their first letters.
    "access_key": rf"(?<![0-9A-Za-z])(?:{_KEY_STARTS})[0-9A-Za-z_-]{{16,}}+",
    "ipv6": rf"(?<![0-9A-Za-z:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]*\d)(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?)(?![0-9A-Za-z:])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|(?<!\d)\(\d{2,4}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
    rf"|(?<![\p{{L}}\d])(?<!\d[.,/-])(?:{_NATIONAL})(?![.,/-]?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.])\d{4}(?:(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[ -]\d{6}[ -]\d{4,5})(?!\d)",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "name": rf"(?<![\p{{L}}\p{{N}}]){_TITLES}{_NAME_PART}(?:[ -]{_NAME_PART})*+",
}
# Nothing begins at white space or at a letter inside a word, which spares most places a closer look.
ENTITY = rf"(?!\s|(?<=[0-9A-Za-z])[A-Za-z])(?:{'|'.join(f'(?:{p})' for p in PATTERNS.values())})"

GIVEN_NAMES = {
    ("female", "latin"): "Alma Berta Clara Dora Elena Flora Greta Helga Irma Julia Karla Laura Mona Nora Olga Paula",
    ("male", "latin"): "Adam Bruno Carl David Emil Franz Georg Hugo Ivan Jonas Kurt Leon Max Nils Oskar Paul",
    ("female", "cyrillic"): "Алла Белла Вера Галина Дарья Елена Жанна Зоя Инна Ирина Клара Лидия Мария Нина Ольга Рита",
    ("male", "cyrillic"): "Антон Борис Вадим Глеб Денис Егор Захар Иван Игорь Кирилл Лев Марк Никита Олег Павел Роман",
}
SYLLABLES = {
    "latin": "ba be bo da do fe ga ha jo ka ke la le li lo ma me mi mo na ne ni no pa re ri ro sa se ta te vo",
    "cyrillic": "ба бе бо ва ве да до за зо ка ко ла ле ли ло ма ме ми мо на не ни но па пе ра ре ро са се та то",
}
# Endings of made-up names: surnames, and given names once those of the lists are taken.
ENDINGS = {
    ("surname", "latin"): "mann", ("surname", "cyrillic"): "нов",
    ("female", "latin"): "na", ("female", "cyrillic"): "на",
    ("male", "latin"): "rik", ("male", "cyrillic"): "рик",
}
# How a word of a name is written where it stands for itself: its role, a bar, the word.
_ROLES = {"surname": "s", "female": "f", "male": "m"}


def _byte(digest: Column, i: Column | int) -> Column:
    """The i-th byte (from 0, around again after 64) of a SHA-512 digest in hex."""
    at = F.pmod(F.lit(i) if isinstance(i, int) else i, F.lit(64)) * 2 + 1
    return F.conv(F.substring(digest, at, F.lit(2)), 16, 10).cast("int")


def _pick(words: str, n: Column) -> Column:
    words = words.split()
    return F.element_at(F.array(*[F.lit(w) for w in words]), F.pmod(n, F.lit(len(words))) + 1)


def _same_classes(text: Column, digest: Column) -> Column:
    """Digits for digits, letters for letters of the same case; other characters stay."""

    def swap(c: Column, i: Column) -> Column:
        n = _byte(digest, i)
        digit, lower, upper = (c.between(a, b) for a, b in ("09", "az", "AZ"))
        return (
            F.when(digit, (n % 10).cast("string"))
            .when(lower, F.char(97 + n % 26))
            .when(upper, F.char(65 + n % 26))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def _luhn(digits: Column) -> Column:
    """The check sum of a card number, 0 for a valid one."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int") + 1)),
    )
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10


def _card(value: Column, digest: Column) -> Column:
    """Another number of the same grouping and first digit, valid if this one is."""
    changed = F.concat(F.substring(value, 1, 1), F.substring(_same_classes(value, digest), F.lit(2), F.length(value)))
    body = F.substring(changed, F.lit(1), F.length(value) - 1)
    digits = F.regexp_replace(body, "[^0-9]", "")
    check = F.pmod(10 - _luhn(F.concat(digits, F.lit("0"))), F.lit(10)).cast("string")
    return F.when(_luhn(F.regexp_replace(value, "[^0-9]", "")) == 0, F.concat(body, check)).otherwise(changed)


def _email(value: Column, digest: Column, key: Column) -> Column:
    """Another mailbox; addresses of one domain stay together under a reserved domain."""
    name, domain = F.substring_index(value, "@", 1), F.lower(F.substring_index(value, "@", -1))
    own = F.sha2(F.concat(key, domain), 512)
    host = F.concat(_same_classes(F.substring_index(domain, ".", 1), own), F.substring(own, 1, 4))
    return F.concat(_same_classes(name, digest), F.lit("@"), host, F.lit(".example."), _pick("com net org", _byte(own, 9)))


def _name_parts(value: Column) -> Column:
    """The words of a titled name without the title."""
    return F.split(F.regexp_replace(value, _TITLE_START, ""), "[ -]")


def _words_with_roles(value: Column) -> Column:
    """The words of a titled name, each with its role: the last is a surname."""
    female = F.regexp_extract(value, _TITLE_START, 0).rlike(rf"\b(?:{'|'.join(TITLES['female'])})\b")
    given = F.when(female, _ROLES["female"]).otherwise(_ROLES["male"])
    # An array of one element holds the words, so that they are split once.
    name = F.array(F.struct(_name_parts(value).alias("words"), given.alias("given")))

    def with_role(e: Column) -> Column:
        last = F.size(e["words"]) - 1
        return F.transform(e["words"], lambda w, i: F.concat(F.when(i < last, e["given"]).otherwise(_ROLES["surname"]), F.lit("|"), w))

    return F.transform(name, with_role)[0]


def _syllables(script: str, digest: Column, n: Column) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(1), n), lambda k: _pick(SYLLABLES[script], _byte(digest, k))), "")


def _name_word(value: Column, digest: Column, attempt: Column) -> Column:
    """Another word of the same role and script. Given names come from a list first; later attempts,
    and surnames, are put together from syllables, one more each time, so there is always a free one."""
    role, word = F.substring(value, 1, 1), F.substring(value, F.lit(3), F.length(value))
    new = None
    for (name, script), ending in ENDINGS.items():
        stem = _syllables(script, digest, (3 if name == "surname" else 1) + attempt)
        made = F.initcap(F.concat(stem, F.lit(ending)))
        if (name, script) == ("surname", "cyrillic"):
            made = F.when(word.rlike("[ая]$"), F.concat(made, F.lit("а"))).otherwise(made)
        if name != "surname":
            made = F.when(attempt == 0, _pick(GIVEN_NAMES[name, script], _byte(digest, 0))).otherwise(made)
        mine = (role == _ROLES[name]) & (word.rlike(r"^\p{IsCyrillic}") == F.lit(script == "cyrillic"))
        new = F.when(mine, made) if new is None else new.when(mine, made)
    return F.concat(role, F.lit("|"), F.when(word.endswith("."), F.regexp_replace(new, r"^(.).*", "$1.")).otherwise(new))


def _parts(values: Column) -> Column:
    """Detected values with each name replaced by its words, for which surrogates are drawn one by one."""
    return F.flatten(F.transform(values, lambda v: F.when(v.rlike(_TITLE_START), _words_with_roles(v)).otherwise(F.array(v))))


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The replacement of a detected value, or of one word of a name; another ``attempt`` gives another one."""
    key = F.lit(f"{key}|")
    digest = F.sha2(F.concat(key, value, F.lit("|"), attempt.cast("string")), 512)
    octets = F.array_join(F.array(*[(1 + _byte(digest, i) % 254).cast("string") for i in range(4)]), ".")
    hexadecimal = F.substring(F.repeat(digest, F.ceil(F.length(value) / 128).cast("int")), F.lit(1), F.length(value))
    group = F.transform(F.split(value, ""), lambda c, i: F.when(c == ":", c).otherwise(F.substring(digest, i % 128 + 1, F.lit(1))))
    start = F.regexp_extract(value, f"^(?:{_KEY_STARTS})", 0)
    access_key = F.concat(start, _same_classes(F.substring(value, F.length(start) + 1, F.length(value)), digest))
    code = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])|\d)", 0)
    phone = F.concat(code, _same_classes(F.substring(value, F.length(code) + 1, F.length(value)), digest))
    is_a = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    return (
        F.when(value.rlike(r"^[fms]\|"), _name_word(value, digest, attempt))
        .when(is_a["email"], _email(value, digest, key))
        .when(is_a["secret"], F.when(value == F.upper(value), F.upper(hexadecimal)).otherwise(hexadecimal))
        .when(is_a["access_key"], access_key)
        .when(is_a["ip"], octets)
        .when(is_a["ipv6"], F.array_join(group, ""))
        .when(is_a["phone"], phone)
        .when(is_a["card"], _card(value, digest))
        .otherwise(_same_classes(value, digest))
    )


def _replaced(text: Column, found: Column, new: Column) -> Column:
    """``text`` with the ``found`` values replaced, and the names among them also where they have no title."""
    between = F.split(text, ENTITY, -1)
    titled = F.filter(F.zip_with(found, new, lambda a, b: F.struct(a.alias("old"), b.alias("new"))), lambda e: e["old"].rlike(_TITLE_START))
    parts = F.struct(
        F.flatten(F.transform(titled, lambda e: _name_parts(e["old"]))).alias("old"),
        F.flatten(F.transform(titled, lambda e: _name_parts(e["new"]))).alias("new"),
    )

    def untitled(piece: Column, names: Column) -> Column:
        words = F.regexp_extract_all(piece, F.lit(_MENTION), F.lit(0))
        swapped = F.transform(words, lambda w: F.coalesce(F.get(names["new"], F.array_position(names["old"], w).cast("int") - 1), w))
        return F.array_join(F.zip_with(F.split(piece, _MENTION, -1), F.concat(swapped, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")

    def hidden(names: Column) -> Column:
        return F.when(F.size(names["old"]) > 0, F.transform(between, lambda piece: untitled(piece, names))).otherwise(between)

    pieces = F.transform(F.array(parts), hidden)[0]
    return F.array_join(F.zip_with(pieces, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def _retries(values: DataFrame, key: str) -> DataFrame:
    """Values whose first surrogate is taken: value, attempt (1 or more)."""
    # Initials stand for many names, so they may share surrogates.
    found = values.where(~F.col("value").rlike(r"^[fm]\|.*\.$")).select("value").distinct()
    now = written(found.select("value", F.lit(0).alias("attempt"), surrogate(F.col("value"), key, F.lit(0)).alias("new")), "surrogates")
    while True:
        turn = F.row_number().over(Window.partitionBy("new").orderBy("attempt", "value"))
        real = now.select(F.col("value").alias("new"), F.lit(True).alias("real"))
        checked = now.withColumn("turn", turn).join(real, "new", "left").withColumn(
            "taken", (F.col("turn") > 1) | F.col("real").isNotNull()
        )
        if checked.where("taken").isEmpty():
            return now.where("attempt > 0").select("value", "attempt")
        attempt = F.col("attempt") + F.col("taken").cast("int")
        again = checked.select("value", attempt.alias("attempt"), "new", "taken")
        new = F.when(F.col("taken"), surrogate(F.col("value"), key, F.col("attempt"))).otherwise(F.col("new"))
        now = written(again.select("value", "attempt", new.alias("new")), "surrogates")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with e-mail and IP addresses, phone, card, account and social security
    numbers, secrets, access keys and titled names in ``text`` replaced by surrogates. Words of a
    titled name are replaced everywhere in its text where they begin with a capital letter, with and
    without the title. That includes ordinary words: after "Mr Young", "Young people" changes too,
    since a name left in the text would be worse.

    Surrogates depend on ``key`` and the value alone. They are checked against each
    other and against all real values of the table, and those that collide are drawn
    again. Null texts stay null; columns and rows are otherwise as they were.
    """
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    parts = F.array_distinct(_parts(found))
    values = written(docs.select(F.xxhash64("text").alias("text_hash"), F.explode(parts).alias("value")), "personal-values")
    again = written(
        values.join(_retries(values, key), "value")
        .distinct()
        .groupBy("text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias("attempts")),
        "surrogate-retries",
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash")).join(again, "text_hash", "left")
    text = F.col("row.text")
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))

    def drawn(part: Column) -> Column:
        return surrogate(part, key, F.coalesce(F.col("attempts")[part], F.lit(0)))

    def name(value: Column) -> Column:
        words = F.transform(_words_with_roles(value), lambda w: F.regexp_replace(drawn(w), r"^.\|", ""))
        return F.concat(F.regexp_extract(value, _TITLE_START, 0), F.array_join(words, " "))

    def new_of(values: Column) -> Column:
        return F.transform(values, lambda v: F.when(v.rlike(_TITLE_START), name(v)).otherwise(drawn(v)))

    # Arrays of one element hold the values and surrogates, so that each is computed once.
    pair = F.transform(F.array(found), lambda old: F.struct(old.alias("old"), new_of(old).alias("new")))
    changed = F.transform(pair, lambda e: _replaced(text, e["old"], e["new"]))[0]
    changed = F.when(text.rlike(ENTITY), changed).otherwise(text)
    return rows.select(*[changed.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
