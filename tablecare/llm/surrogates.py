"""Replacing personal data and secrets by keyed surrogates, with built-in functions only.

Every letter or digit of an entity moves within its own small alphabet (digits,
vowels or consonants of one case and script) by a keyed amount that depends on
what stands before it. So a surrogate keeps length, script, case and punctuation,
the same entity gets the same surrogate everywhere, and two entities never share
one: equal surrogates would need equal first characters, then equal second ones,
and so on. Every movable character really moves. No table of entities is needed,
and no row leaves its task.

Type rules keep the result believable: network addresses stay in range, card
numbers keep their check digit's validity, phone numbers their country code,
mail addresses get a reserved top-level domain, and known given names are
replaced by others of the same gender and script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Given names by script and gender. A name moves within its own list.
GIVEN_NAMES = {
    "latin_male": "James John Robert Michael David Thomas Peter Paul Hans Karl Pierre Jean Luis Carlos",
    "latin_female": "Mary Anna Sarah Linda Emma Laura Julia Karin Petra Marie Claire Sofia Lucia Carmen",
    "cyrillic_male": "Иван Пётр Олег Павел Сергей Андрей Николай Дмитрий",
    "cyrillic_female": "Анна Ольга Мария Елена Ирина Наталья Светлана Татьяна",
}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME = r"\p{Lu}[\p{L}'’-]{1,30}+"
#: Names that are also words at the start of a sentence, or months.
AMBIGUOUS_NAMES = "April August Bill Art Frank Grace Hope Joy June Long Mark May Might Rich Rose Will Young".split()
#: What announces a name or a secret; it stays in the text.
TITLE = r"(?:Mrs|Mr|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr|Г-жа|Г-н)\.?\s"
SECRET_NAME = (r"(?:[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Pp]assword|PASSWORD|[Pp]asswd|[Aa]pi[_-]?[Kk]ey|API[_-]?KEY)"
               r"\s{0,3}[=:]\s{0,3}[\"']?")
#: What precedes a full name that has neither title nor known given name.
INTRODUCTION = r"(?:[Mm]y name is|[Nn]ame:|[Cc]ontact:|[Pp]atient:|[Cc]ustomer:|[Ss]igned:?)\s"
#: Known given names and a surname, without a title.
FULL_NAME = rf"(?:(?:{'|'.join(' '.join(GIVEN_NAMES.values()).split())}) ){{1,3}}{_NAME}"
#: Patterns in order of precedence. All begin where a word or number begins, and
#: repetition is bounded or possessive, so long texts are read in one pass.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}+",
    "secret": SECRET_NAME + r"[\p{L}\p{N}_/+=.~-]{8,256}+"
              r"|(?:[0-9a-f]{32,128}+|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,64}+)(?![\p{L}\p{N}])",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "national_id": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{2,7}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
             r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)|\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])",
    "person": rf"{TITLE}{_NAME}(?: {_NAME}){{0,2}}|{INTRODUCTION}{_NAME}(?: {_NAME}){{1,2}}|{FULL_NAME}",
}
ANY_ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"

#: Long numbers whose check digit is wrong are no card numbers and stay.
NUMBER = "number"
_HEX = "0123456789abcdef"
#: Letters move within these; others stay as they are.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "àáâäèéêëìíîïòóôöùúûü", "çñß", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "ÇÑ",
             "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
             "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"]


def _draw(key: str, kind: str, before: Column, choices: Column | int) -> Column:
    """A keyed number from 0 to ``choices - 1`` that depends on the text before."""
    digest = F.sha2(F.concat(F.lit(f"{key}\0{kind}\0"), before), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 12), 16, 10).cast("long"), choices).cast("int")


def _moved(key: str, kind: str, entity: Column, alphabets: list[str] = ALPHABETS) -> Column:
    """Every character moved within its alphabet; a bijection on texts of one form."""
    def move(char: Column, i: Column) -> Column:
        home = F.lit(None).cast("string")
        for alphabet in reversed(alphabets):
            home = F.when(F.instr(F.lit(alphabet), char) > 0, alphabet).otherwise(home)
        size = F.length(home)
        step = _draw(key, kind, F.substring(entity, F.lit(1), i), size - 1) + 1
        return F.when(home.isNull(), char).otherwise(
            F.substring(home, F.pmod(F.instr(home, char) - 1 + step, size) + 1, F.lit(1)))

    return F.array_join(F.transform(F.split(entity, ""), move), "")


def _moved_octets(key: str, entity: Column) -> Column:
    octets = F.split(entity, r"\.")

    def move(octet: Column, i: Column) -> Column:
        before = F.array_join(F.slice(octets, F.lit(1), i), ".")
        return F.pmod(octet.cast("int") + 1 + _draw(key, "ip", before, 255), 256).cast("string")

    return F.array_join(F.transform(octets, move), ".")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string, the last digit counted once."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5)).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _moved_card(key: str, entity: Column) -> Column:
    """All digits but the last move; the last keeps the check sum as it was."""
    digits = lambda c: F.regexp_replace(c, r"\D", "")
    body = _moved(key, "card", F.substring(entity, F.lit(1), F.length(entity) - 1))
    zero = F.concat(digits(body), F.lit("0"))
    last = F.pmod(_check_sum(digits(entity)) - _check_sum(zero), F.lit(10))
    return F.concat(body, last.cast("string"))


def _moved_person(key: str, entity: Column) -> Column:
    """A known given name becomes another of its list; other names are respelled."""
    def move(name: Column) -> Column:
        # A respelling that happens to be a listed name is respelled again, so it
        # never meets a name that the lists give out.
        once = _moved(key, "person", name)
        listed = sorted({n for names in GIVEN_NAMES.values() for n in names.split()})
        out = F.when(once.isin(listed), _moved(key, "person", once)).otherwise(once)
        for group, names in GIVEN_NAMES.items():
            each = F.array(*[F.lit(n) for n in names.split()])
            size = len(names.split())
            step = 1 + _draw(key, group, F.lit(""), size - 1)
            at = F.array_position(each, name).cast("int")
            out = F.when(at > 0, F.element_at(each, F.pmod(at - 1 + step, F.lit(size)) + 1)).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(entity, " "), move), " ")


def entity_type(entity: Column) -> Column:
    """The type of a text that ``ANY_ENTITY`` found; ``NUMBER`` if it only looks like a card."""
    kind = F.when(entity.rlike(f"^(?:{TITLE}|{INTRODUCTION}|{FULL_NAME}$)"), "person").when(entity.rlike("^" + SECRET_NAME), "secret")
    for name in ("email", "ip", "iban", "national_id", "card", "phone"):
        this = F.when(_check_sum(F.regexp_replace(entity, r"\D", "")) % 10 == 0, name).otherwise(NUMBER) if name == "card" else name
        kind = kind.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), this)
    return kind.otherwise("secret")


def surrogate(found: Column, key: str) -> Column:
    """The replacement of one detected entity under ``key``."""
    kind = entity_type(found)
    cue = F.regexp_extract(found, rf"^(?:{TITLE}|{INTRODUCTION}|{SECRET_NAME}|\+\d{{1,3}}(?=\D)|[A-Z]{{2}}(?=\d{{2}}))?", 0)
    cue = F.when(kind.isin("person", "secret", "phone", "iban"), cue).otherwise("")
    entity = F.substring(found, F.length(cue) + 1, F.length(found))
    new = (F.when(kind == "email", F.concat(_moved(key, "email", entity), F.lit(".example")))
           .when(kind == "ip", _moved_octets(key, entity))
           .when(kind == "card", _moved_card(key, entity))
           .when(kind == "person", _moved_person(key, entity))
           .when(entity.rlike("^[0-9a-f]+$"), _moved(key, "secret", entity, [_HEX]))
           .otherwise(_moved(key, "other", entity)))
    return F.when(kind == NUMBER, found).otherwise(F.concat(cue, new))


def _bare(name: Column) -> Column:
    return F.regexp_replace(name, "['’](?:s)?$", "")


def _later_mentions(text: Column, names: Column, key: str) -> Column:
    """``text`` with every word that is one of ``names`` replaced as it was in the full name."""
    word = rf"(?<![\p{{L}}\p{{N}}]){_NAME}"
    new = F.transform(F.regexp_extract_all(text, F.lit(word), F.lit(0)), lambda w: F.when(
        F.array_contains(names, _bare(w)), F.concat(
            _moved_person(key, _bare(w)), F.substring(w, F.length(_bare(w)) + 1, F.length(w)))).otherwise(w))
    return F.array_join(F.zip_with(F.split(text, word, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def replace_entities(docs: DataFrame, key: str, text: str = "text",
                     entities: str | None = "entities") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; other columns stay as they are.

    Adds an array column of the types found, in text order, named ``entities``
    (none if that is None). Later mentions of a name are replaced too, unless the name is
    also another word. Texts without entities, NULL and empty ones come back
    unchanged, with an empty array. Different keys give different surrogates; who
    knows the key can undo them, so keep it apart from the data.
    """
    found = docs.select(F.struct("*").alias("doc"), F.coalesce(
        F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0)),
        F.array().cast("array<string>")).alias("found"))
    persons = F.filter("found", lambda e: entity_type(e) == "person")
    original = F.col("doc")[text]
    names = F.flatten(F.transform(persons, lambda e: F.transform(
        F.split(F.regexp_replace(e, f"^(?:{TITLE}|{INTRODUCTION})", ""), " "), _bare)))
    found = found.withColumn("names", F.filter(names, lambda n: ~n.isin(AMBIGUOUS_NAMES) & (
        F.instr(original, F.concat(F.lit(" "), F.lower(n), F.lit(" "))) == 0)))
    woven = F.array_join(F.zip_with(
        F.split(original, ANY_ENTITY, -1), F.transform("found", lambda e: surrogate(e, key)),
        lambda a, b: F.concat(F.when(F.size("names") > 0, _later_mentions(a, F.col("names"), key)).otherwise(a),
                              F.coalesce(b, F.lit("")))), "")
    clean = F.when(F.size("found") > 0, woven).otherwise(original)
    columns = [clean.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns if c != entities]
    if entities:
        columns.append(F.filter(F.transform("found", entity_type), lambda kind: kind != NUMBER).alias(entities))
    return found.select(*columns)
