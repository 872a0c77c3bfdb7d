"""Personal data and secrets replaced by surrogates of the same kind.

Detected are e-mail addresses, phone numbers, IP addresses, payment card and bank
account numbers, social security numbers, access keys, tokens and passwords, and
names after a form of address.  A surrogate
is drawn from a keyed hash of the person, number or address meant, not of its spelling:
a card written with and without spaces stays one card, and 'Mr John Smith', 'Dr Smith' and
a later 'Smith' in the same document stay one family name.  It is the same wherever the
value occurs and tells nothing without the key.  It keeps the format: digits stay digits
and letters stay letters of the same case, IP addresses stay valid, card
numbers keep their first digit and end in a valid check digit, bank account numbers
keep their country and have valid check digits, and names follow the
form of address in gender and the original in script (Latin or Cyrillic).

Distinct values must stay distinct.  All values of the corpus are therefore listed
once; where two surrogates collide, or one equals a real value, a further draw is
made until none does.  Later draws add characters to names, phone numbers, e-mail
addresses and secrets, so that no number of values uses up their surrogates.  Texts
without findings pass straight through; only the others are joined with their surrogates.

Null texts stay null.  Rows with the same id and text are treated alike.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.shared import let, stored

#: Forms of address before a name, by the gender they imply.
MALE = "Mr Herr Señor Monsieur Signor господин".split()
FEMALE = "Mrs Ms Miss Frau Señora Madame Signora госпожа".split()
EITHER = "Dr Prof доктор".split()

_TITLE = rf"(?<![\p{{L}}])(?:{'|'.join(MALE + FEMALE + EITHER)})\.? "
#: A first name or initial, and the small words of a family name.
_GIVEN = r"(?:\p{Lu}(?:\.|[\p{L}'-]+) )"
_PARTICLE = r"(?:(?:de|del|della|den|der|di|du|la|van|von) )"
#: What stands before a secret.  After the words of the second line, which prose uses
#: as well, only long values with a digit count.
_SET = r"""["']?\s{0,3}[:=]\s{0,3}["']?"""
_LABEL = (rf"(?:(?iu:password|passwd|pwd|passwort|contraseña|пароль){_SET}(?=[^\s\"'])"
          rf"|(?i:secret|token|api[_-]?key|access[_-]?key|secret[_-]?key){_SET}(?=[^\s\"']{{8}})(?=[^\s\"'\d]*\d))")
#: Fixed beginnings of access keys and tokens.
_MARK = r"(?:AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|AIza|eyJ)"
_HEX = "[0-9A-Fa-f]{1,4}"
#: Kinds of values and their patterns; a text position belongs to the first that matches.
KINDS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": rf"{_LABEL}[^\s\"']+|(?:AKIA|ASIA)[A-Z0-9]{{16}}(?![A-Za-z0-9])"
              rf"|(?<![A-Za-z0-9]){_MARK}[A-Za-z0-9_-]{{16,}}(?:\.[A-Za-z0-9_-]+)*"
              r"|(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "ip6": rf"(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}"
           rf"|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}|(?:{_HEX}:){{1,7}}:|:(?::{_HEX}){{1,7}})(?![\w:])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?<![\d-])(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
             r"|(?<![\d.,-])(?:\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{2,4}[ /-]\d{5,8})(?![\d-])",
    "name": rf"{_TITLE}{_GIVEN}?{_PARTICLE}*\p{{Lu}}[\p{{L}}'-]+",
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())

#: Surrogate first names by script and gender, and family names by script.
FIRST_NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Noah Oscar Paul",
    ("latin", "female"): "Alma Bella Clara Diana Emma Flora Greta Helena Ida Julia Laura Maria Nora Olga",
    ("cyrillic", "male"): "Антон Борис Вадим Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел",
    ("cyrillic", "female"): "Алла Вера Галина Дарья Елена Жанна Зоя Ирина Лидия Мария Нина Ольга",
}
FAMILY_NAMES = {
    "latin": "Abel Baron Colman Dorn Ferrer Garland Hauser Keller Lambert Mercer Nolan Orlan Palmer "
             "Quint Rossi Salter Torres Vidal Walden Zeller",
    "cyrillic": "Авдеенко Бондаренко Вдовиченко Гнатюк Демченко Ершенко Зинченко Ильенко Кравчук "
                "Лысенко Мельник Назаренко Остапчук Петренко Руденко Савчук Ткаченко Шевчук",
}
#: Syllables that lengthen a family name.
SYLLABLES = {
    "latin": [c + v for c in "bdfgklmnprstvz" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгдзклмнпрст" for v in "аеиоу"],
}
#: Kinds that are written with and without spaces or dashes.
SPACED = ("phone", "card", "social", "iban")
#: Parts that the occurrences of a frequent value are spread over.
VALUE_PARTS = 8
LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"


def kind_of(value: Column) -> Column:
    """The first kind whose pattern matches the whole value."""
    # Secrets have many forms, so they are what no other kind matches.
    kind = F.lit("secret")
    for name, pattern in reversed([(k, p) for k, p in KINDS.items() if k != "secret"]):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def _draw(value: Column, attempt: Column, key: str) -> Column:
    """Keyed hash of a value and attempt, as 128 hex digits."""
    return F.sha2(F.concat_ws("\u0000", F.lit(key), attempt.cast("string"), value), 512)


def _number(draw: Column, place: Column | int, below: int) -> Column:
    """A number below ``below`` from the hex digits of a draw at ``place``."""
    place = place if isinstance(place, Column) else F.lit(place)
    digits = F.substring(draw, F.pmod(place * 3, F.lit(120)) + 1, F.lit(7))
    return F.pmod(F.conv(digits, 16, 10).cast("long") + place * 7, F.lit(below)).cast("int")


def _shaped(value: Column, draw: Column) -> Column:
    """Every digit and letter replaced by another of its class.

    Letters outside the Latin and Russian alphabets become Latin ones.
    """
    def other(char: Column, place: Column) -> Column:
        pick = lambda chars: F.substring(F.lit(chars), _number(draw, place, len(chars)) + 1, F.lit(1))
        return (F.when(char.between("0", "9"), pick(DIGITS)).when(char.between("a", "z"), pick(LOWER))
                .when(char.between("A", "Z"), pick(LOWER.upper()))
                .when(char.between("а", "я"), pick("абвгдежзийклмнопрстуфхцчшщъыьэюя"))
                .when(char.between("А", "Я"), pick("АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"))
                .when(char > "\u007f", pick(LOWER)).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _added(draw: Column, count: Column, parts: Sequence[str]) -> Column:
    """``count`` drawn parts in a row; none when it is not positive."""
    known = F.array(*map(F.lit, parts))
    return F.when(count > 0, F.array_join(F.transform(
        F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
        lambda i: F.get(known, _number(draw, i + 4, len(parts)))), "")).otherwise("")


def _hex_shaped(value: Column, draw: Column) -> Column:
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.substring(
        F.lit("0123456789abcdef"), _number(draw, i, 16) + 1, F.lit(1))), "")


def _ip6(value: Column, draw: Column) -> Column:
    """An address with other digits; later attempts take one of full length."""
    same = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == ":", c).otherwise(
        F.substring(F.lit("123456789abcdef"), _number(draw, i, 15) + 1, F.lit(1)))), "")
    full = F.concat_ws(":", *[F.substring(draw, 4 * i + 1, 4) for i in range(8)])
    return F.when(F.col("attempt") > 2, full).otherwise(same)


def _iban(value: Column, draw: Column) -> Column:
    """An account number of the same country and layout with valid check digits."""
    country = F.substring(value, 1, 2)
    account = _shaped(value.substr(F.lit(5), F.length(value)), draw)
    # Letters count as 10 to 35; the remainder by 97 is taken digit by digit.
    chars = F.split(F.concat(F.regexp_replace(account, " ", ""), country, F.lit("00")), "")
    rest = F.aggregate(chars, F.lit(0), lambda r, c: F.when(
        c.between("0", "9"), r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def _card(value: Column, draw: Column) -> Column:
    """A card number of the same layout and first digit with a valid check digit."""
    body = F.concat(F.substring(value, 1, 1), _shaped(
        value.substr(F.lit(2), F.length(value) - 2), draw))
    digits = F.split(F.regexp_replace(body, r"\D", ""), "")
    # Every other digit counts double, beginning with the one before the check digit.
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(
        (F.size(digits) - i) % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
        .otherwise(d.cast("int"))), F.lit(0), lambda a, b: a + b)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _script(name: Column) -> Column:
    return F.when(name.rlike(r"\p{IsCyrillic}$"), "cyrillic").otherwise("latin")


def _pick(names: str, draw: Column, place: int) -> Column:
    return F.get(F.array(*map(F.lit, names.split())), _number(draw, place, len(names.split())))


def _family(name: Column, draw: Column) -> Column:
    """A family name of the same script."""
    cyrillic = _script(name) == "cyrillic"
    family = lambda place: F.when(cyrillic, _pick(FAMILY_NAMES["cyrillic"], draw, place)).otherwise(
        _pick(FAMILY_NAMES["latin"], draw, place))
    # Later attempts take a double family name, which gives them room.
    last = F.when(F.col("attempt") == 0, family(2)).otherwise(F.concat_ws("-", family(2), family(3)))
    more = F.when(F.col("attempt") > 3, F.concat(F.lit("-"), family(4))).otherwise("")
    # From then on each attempt adds a syllable, so there is always more room.
    longer = F.when(cyrillic, _added(draw, F.col("attempt") - 4, SYLLABLES["cyrillic"])).otherwise(
        _added(draw, F.col("attempt") - 4, SYLLABLES["latin"]))
    return F.concat(last, more, longer)


def name_parts(value: Column) -> Column:
    """struct(title, given, particles, family) of a name as it was found."""
    part = lambda n: F.regexp_extract(value, rf"^({_TITLE})({_GIVEN}?)({_PARTICLE}*)(.*)$", n)
    return F.struct(part(1).alias("title"), F.trim(part(2)).alias("given"), part(3).alias("particles"),
                    part(4).alias("family"))


def entity_of(value: Column, kind: Column) -> Column:
    """What a value stands for, whatever its spelling."""
    return (F.when(kind == "name", F.lower(name_parts(value)["family"])).when(kind == "email", F.lower(value))
            .when(kind.isin(*SPACED), F.regexp_replace(value, "[^+A-Za-z0-9]", "")).otherwise(value))


def _given(given: Column, gender: Column, script: Column, key: str) -> Column:
    """A first name of the same gender and script; an initial stays an initial."""
    draw = _draw(F.lower(given), F.lit(0), key)
    found = F.lit("")
    for (letters, sex), names in FIRST_NAMES.items():
        found = F.when((script == letters) & (gender == sex), _pick(names, draw, 1)).otherwise(found)
    initial = F.concat(F.substring(found, 1, 1), F.lit("."))
    return F.when(given == "", "").when(given.endswith("."), initial).otherwise(found)


def _poured(value: Column, characters: Column) -> Column:
    """``value`` with its digits and letters replaced by ``characters`` in turn."""
    bare = lambda text: F.regexp_replace(text, "[^A-Za-z0-9]", "")
    placed = F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[A-Za-z0-9]"), F.substring(
        bare(characters), F.length(bare(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c))
    rest = F.substring(bare(characters), F.length(bare(value)) + 1, F.length(characters))
    return F.concat(F.array_join(placed, ""), rest)


def surrogate(value: Column, draw: Column) -> Column:
    """The surrogate of an entity of the columns' ``kind`` and ``attempt``."""
    octets = F.concat_ws(".", *[(_number(draw, i, 223) + 1).cast("string") for i in range(4)])
    email = F.concat(_shaped(F.substring_index(value, "@", 1), draw),
                     _added(draw, F.col("attempt") - 2, LOWER), F.lit("@"),
                     _shaped(F.regexp_extract(value, r"@(.*)\.", 1), F.reverse(draw)),
                     F.lit("."), F.substring_index(value, ".", -1))
    # The country code stays.
    code = F.regexp_extract(value, r"^\+(?:[17]|\d\d)", 0)
    phone = F.concat(code, _shaped(value.substr(F.length(code) + 1, F.length(value)), draw),
                     _added(draw, F.col("attempt") - 2, DIGITS))
    label = F.regexp_extract(value, f"^{_LABEL}", 0)
    bare = value.substr(F.length(label) + 1, F.length(value))
    marked = F.regexp_extract(bare, f"^{_MARK}?", 0)
    secret = (F.when(bare.rlike("^[0-9a-f]{32,}$"), _hex_shaped(bare, draw))
              .when(bare.rlike("^[0-9A-F]{32,}$"), F.upper(_hex_shaped(bare, draw)))
              .otherwise(F.concat(marked, _shaped(bare.substr(F.length(marked) + 1, F.length(bare)), draw))))
    # A value of marks alone has nothing to replace and gets letters instead.
    secret = F.concat(label, F.when(bare.rlike(r"[\p{L}\p{Nd}]"), F.concat(
        secret, _added(draw, F.col("attempt"), LOWER))).otherwise(
            _added(draw, F.col("attempt") + 12, LOWER)))
    kind = F.col("kind")
    return (F.when(kind == "email", email).when(kind == "ip", octets).when(kind.isin("phone", "social"), phone)
            .when(kind == "ip6", _ip6(value, draw)).when(kind == "iban", _iban(value, draw))
            .when(kind == "card", _card(value, draw)).when(kind == "name", _family(value, draw))
            .otherwise(secret))


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, kind, drawn) for distinct ``entities``; none repeats or is an entity itself."""
    todo = stored(entities.distinct().withColumn("attempt", F.lit(0)), "surrogates")
    taken, done = todo.select(F.col("entity").alias("plain")), []
    while not todo.isEmpty():
        draw = _draw(F.col("entity"), F.col("attempt"), key)
        drawn = todo.withColumn("drawn", let(draw, lambda d: surrogate(F.col("entity"), d))).withColumn(
            "plain", F.when(F.col("kind") == "name", F.lower("drawn")).otherwise(F.col("drawn")))
        first = Window.partitionBy("plain").orderBy("entity", "kind")
        won = (drawn.join(taken, "plain", "left_anti").withColumn("turn", F.row_number().over(first))
               .where("turn = 1").select("entity", "kind", "drawn", "plain"))
        done.append(stored(won, "surrogates"))
        taken = taken.union(done[-1].select("plain"))
        todo = stored(todo.join(done[-1], ["entity", "kind"], "left_anti")
                      .withColumn("attempt", F.col("attempt") + 1), "surrogates")
    if not done:
        return todo.select("entity", "kind", F.lit("").alias("drawn"))
    return reduce(DataFrame.union, done).select("entity", "kind", "drawn")


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate, others) for distinct ``values``.

    ``others`` maps the words of a name that may stand alone elsewhere to their surrogates.
    """
    value, kind, name = F.col("value"), F.col("kind"), F.col("name")
    known = stored(values.distinct().withColumn("kind", kind_of(value))
                   .withColumn("entity", entity_of(value, kind)), "surrogates")
    title = name["title"]
    starts = lambda titles: title.rlike("|".join(f"^{t}\\b" for t in titles))
    gender = F.when(starts(MALE), "male").when(starts(FEMALE), "female")
    # 'Dr' tells no gender, but the same person may have another title elsewhere.
    person = Window.partitionBy("entity", "kind", name["given"])
    chance = F.when(_number(_draw(F.col("entity"), F.lit(0), key), 30, 2) == 0, "male").otherwise("female")
    table = (known.join(entity_surrogates(known.select("entity", "kind"), key), ["entity", "kind"])
             .withColumn("name", F.when(kind == "name", name_parts(value)))
             .withColumn("gender", F.coalesce(gender, F.max(gender).over(person), chance))
             .withColumn("given", _given(name["given"], F.col("gender"), _script(name["family"]), key)))
    full = F.concat(title, F.when(F.col("given") != "", F.concat("given", F.lit(" "))).otherwise(""),
                    name["particles"], F.col("drawn"))
    words = F.filter(F.array(F.struct(name["family"].alias("word"), F.col("drawn").alias("surrogate")),
                             F.struct(name["given"].alias("word"), F.col("given").alias("surrogate"))),
                     lambda w: w["word"].rlike(r"^[\p{L}'-]{2,}$"))
    return table.select("value", "kind", F.when(kind == "name", full).when(
        kind.isin(*SPACED), _poured(value, F.col("drawn"))).otherwise(F.col("drawn")).alias("surrogate"),
        F.when(kind == "name", words).alias("others"))


def _renamed(text: Column, people: Column) -> Column:
    """``text`` with the words of ``people`` (a map) replaced wherever they stand alone."""
    any_of = F.concat(F.lit(r"(?<![\p{L}])(?:"), F.array_join(F.map_keys(people), "|"), F.lit(r")(?![\p{L}])"))
    found = F.transform(F.regexp_extract_all(text, any_of, F.lit(0)), lambda w: people[w])
    return F.array_join(F.zip_with(F.split(text, any_of, -1), F.concat(found, F.array(F.lit(""))),
                                   lambda a, b: F.concat(a, b)), "")


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: id, text with surrogates, and the number of values replaced."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Each text is searched once; later steps read what was found.
    searched = stored(texts.withColumn("found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0))),
                      "surrogates")
    some = F.coalesce(F.size("found") > 0, F.lit(False))
    clean = searched.where(~some).select("id", "text", F.lit(0).alias("replaced"))
    found = searched.where(some).withColumn("text_hash", F.xxhash64("text"))
    values = found.select("id", "text_hash", F.posexplode("found").alias("at", "value"))
    # The occurrences of a frequent value meet its surrogate in several tasks.
    table = stored(surrogate_table(values.select("value"), key), "surrogates").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(VALUE_PARTS - 1))))
    values = values.withColumn("part", F.pmod(F.xxhash64("text_hash", "at"), F.lit(VALUE_PARTS)).cast("int"))
    swaps = (values.join(table, ["value", "part"]).groupBy("id", "text_hash")
             .agg(F.collect_set(F.struct("at", "surrogate")).alias("swaps"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("others")))).alias("others")))
    swaps = swaps.withColumnsRenamed({"id": "swap_id", "text_hash": "swap_hash"})
    same = F.col("id").eqNullSafe(F.col("swap_id")) & (F.col("text_hash") == F.col("swap_hash"))
    # One surrogate a word: 'Mr Kim Lee' and 'Ms Kim Roe' share a first name.
    first = F.filter("others", lambda w, i: (i == 0) | (F.get(F.col("others"), i - 1)["word"] != w["word"]))
    between = let(F.split("text", ANY, -1), lambda parts: F.when(F.size("others") > 0, let(
        F.map_from_entries(first), lambda people: F.transform(parts, lambda part: _renamed(part, people))))
        .otherwise(parts))
    inserted = F.concat(F.array_sort("swaps")["surrogate"], F.array(F.lit("")))
    changed = found.join(swaps, same).select(
        "id", F.array_join(F.zip_with(between, inserted, lambda a, b: F.concat(a, b)), "").alias("text"),
        F.size("swaps").alias("replaced"))
    return clean.unionByName(changed).withColumnsRenamed({"id": id_col})
