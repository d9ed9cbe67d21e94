"""Private data replaced by surrogates of the same kind, in built-in functions only.

Finds e-mail addresses, telephone, card, account and social-security numbers, network
addresses, access tokens and named persons. Each gets a replacement derived from a
secret key, so that one value has the same replacement in every document. Digits stay
digits and letters stay letters of their case.

A person is found by a title or a known given name. From then on each of the person's
names is replaced wherever it stands in the text, so "Mrs Anna Weber", "Anna Weber" and
"Weber" remain one person. Given and family names have replacements of their own, which
keep gender and script; titles stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Given names by script and gender: those found in texts, and those that replace them.
GIVEN_NAMES = {
    ("Latin", "f"): (
        "Alice Amelia Andrea Anna Barbara Beatriz Camille Carmen Caroline Chiara Chloe Claire Claudia Elena Elizabeth Emily Emma Francesca Giulia "
        "Hannah Helen Ingrid Isabel Jennifer Jessica Julia Karen Katharina Laura Linda Lucia Manon Maria Marie Martina Mary Monika Nicole Olivia "
        "Patricia Petra Rachel Sabine Sarah Silvia Sophia Sophie Stefanie Susan Ursula Valentina"
    ).split(),
    ("Latin", "m"): (
        "Alessandro Andreas Andrew Anthony Antoine Antonio Brian Carlos Charles Christopher Daniel David Diego Edward Eric Fernando Giovanni Hans "
        "James Javier John Jonathan Joseph Juan Julien Jürgen Karl Kevin Klaus Louis Luca Manuel Marco Markus Matthew Michael Miguel Nicolas Pablo "
        "Paul Peter Pierre Richard Robert Ryan Stefan Stephen Thomas William Wolfgang"
    ).split(),
    ("Cyrillic", "f"): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("Cyrillic", "m"): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Сергей".split(),
}
# Titles that announce a person, by gender; the others fit anyone.
TITLES = {"f": "Mrs Ms Miss Frau Madame Mme Señora Sra госпожа".split(), "m": "Mr Herr Monsieur Señor Sr господин".split(), "": "Dr Prof".split()}
# Family names are put together from these beginnings, middles and endings.
FAMILY_NAMES = {
    "Latin": ("Al Bran Cor Dal Es Far Gar Hol Ker Lan Mor Nor Or Pel Ros Ser Tal Ul Ver Wen".split(), "a ba de di e fa ga i ka la li ma mi na o ra ri sa ta vi".split(), "bert den ford gard ham lin mann mont ner ris sen son ston ter ton vell ville wick win worth".split()),
    "Cyrillic": ("Бар Вол Гор Дан Зор Кар Лав Мор Нов Пет Сав Тар".split(), "ав ал ан ар ев ел ен ер ин ов ол ор".split(), "аченко енко иченко ович ук ченко чук юк".split()),
}

_EDGE, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_given = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_titles = "|".join(t for ts in TITLES.values() for t in ts)
# Each begins with a cheap look at the first character, as most places in a text start nothing.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?=\d)(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)",
    "ssn": r"(?=\d)(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}]|-\d)",
    "phone": r"(?=[\d+(])(?<![\p{L}\p{N}+(])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}|0\d{2,4}[ /-]\d{5,8})" + _END,
    "card": r"(?=\d)" + _EDGE + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})" + _END,
    "account": r"(?=[A-Z])" + _EDGE + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + _END,
    "token": (
        r"(?=[A-Za-z0-9])" + _EDGE + r"(?:(?=[A-Za-z_-]*\d)(?=[\d_-]*[A-Za-z])[A-Za-z0-9_-]{24,}+"
        r"|(?=[A-Z]*\d)(?=\d*[A-Z])[A-Z0-9]{16,23}" + _END + ")"
    ),
    "person": rf"(?=[A-ZА-Яг]){_EDGE}(?:(?:{_titles})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?|(?:{_given}) \p{{Lu}}[\p{{L}}'-]+)",
}


def _pattern(text: Column, names: Column) -> Column:
    """The kinds of private data that the text can hold at all, and the names of its persons, as one pattern."""
    numeric = "|".join(PATTERNS[k] for k in ("ip", "ssn", "phone", "account", "card", "token"))
    longest_first = F.array_sort(names, lambda a, b: F.length(b) - F.length(a))
    named = F.concat(F.lit(rf"(?=\p{{Lu}}){_EDGE}(?:"), F.array_join(longest_first, "|"), F.lit(f"){_END}"))
    return F.concat_ws("|", F.when(text.contains("@"), PATTERNS["email"]), F.when(text.rlike("[0-9]"), numeric), F.when(F.size(names) > 0, named))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def _masked(value: Column, secret: Column, kept: Column) -> Column:
    """The value with its letters and digits, but for the first ``kept``, exchanged for others of their class."""

    def swap(char: Column, i: Column) -> Column:
        # The n-th letter or digit gets the n-th character of the secret, whatever separators stand between.
        place = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
        code = F.substring(secret, (place - 1) % 64 + 1, F.lit(1))
        low = F.translate(code, "0123456789", "abcdefabcd")
        high = F.translate(code, "0123456789abcdef", "ghijklmnopqrstuv")
        exchanged = (
            F.when(char.rlike(r"^\d$"), F.translate(code, "abcdef", "012345"))
            .when(char.rlike("^[a-f]$"), low)
            .when(char.rlike("^[A-F]$"), F.upper(low))
            .when(char.rlike(r"^\p{Lu}$"), F.upper(high))
            .when(char.rlike(r"^\p{L}$"), high)
            .otherwise(char)
        )
        return F.when(place <= kept, char).otherwise(exchanged)

    return F.array_join(F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), swap), "")


def _number(secret: Column, start: int) -> Column:
    return F.conv(F.substring(secret, start, 6), 16, 10).cast("int")


def _pick(names: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, names)), number % len(names))


def _name(value: Column, given: Column, secret: Column, attempt: Column) -> Column:
    """Another name of the same script; a given name keeps its gender, told by its ending if it is not a known one."""
    listed = lambda gender: value.isin(GIVEN_NAMES["Latin", gender] + GIVEN_NAMES["Cyrillic", gender])
    female = listed("f") | (~listed("m") & value.rlike("[aeаяь]$"))

    def name(script: str) -> Column:
        family = F.concat(*[_pick(part, _number(secret, 1 + 6 * i)) for i, part in enumerate(FAMILY_NAMES[script])])
        f, m = (_pick(GIVEN_NAMES[script, gender], _number(secret, 19)) for gender in "fm")
        return F.when(given & female, f).when(given, m).otherwise(family)

    plain = F.when(value.rlike(r"\p{IsCyrillic}"), name("Cyrillic")).otherwise(name("Latin"))
    first, _, last = FAMILY_NAMES["Latin"]
    return F.when(attempt > 0, F.concat(plain, F.lit("-"), _pick(first, attempt), _pick(last, _number(secret, 25)))).otherwise(plain)


def surrogate(value: Column, key: str, attempt: Column, given_names: Column) -> Column:
    """The replacement of one detected value; another ``attempt`` gives another one."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    # Numbers count as equal in whatever grouping they are written, addresses in whatever case.
    same = F.when(value.rlike(r"^[\d +().-]+$") & ~is_a("ip"), F.regexp_replace(value, r"\D", "")).when(value.contains("@"), F.lower(value)).otherwise(value)

    def build(secret: Column) -> Column:
        address = F.concat_ws(".", (_number(secret, 1) % 223 + 1).cast("string"), *[(_number(secret, i) % 256).cast("string") for i in (7, 13, 19)])
        name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
        ending = F.concat(F.lit("."), F.substring_index(domain, ".", -1))
        host = F.substring(domain, F.lit(1), F.length(domain) - F.length(ending))
        email = F.concat(_masked(name, secret, F.lit(0)), F.lit("."), F.translate(F.substring(secret, 40, 10), "abcdef", "012345"), F.lit("@"), _masked(host, F.sha2(F.concat(F.lit(key), F.lower(domain)), 256), F.lit(0)), ending)
        country = F.when(value.startswith("+"), F.length(F.regexp_extract(value, r"^\+(\d{1,3})(?=\D)", 1))).otherwise(0)
        kept = F.when(is_a("account"), 2).otherwise(country)
        name = _name(value, F.array_contains(given_names, value), secret, attempt)
        return F.when(value.contains("@"), email).when(is_a("ip"), address).when(~value.rlike("[0-9]"), name).otherwise(_masked(value, secret, kept))

    return _bound(F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), same), 256), build)


def names_of_persons(text: Column) -> Column:
    """The persons in the text, without titles and possessive endings: ``Anna Weber``, or ``Weber`` after a title."""
    bare = rf"^(?:{_titles})\.? |'s$|['-]+$"
    found = F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0))
    return F.array_distinct(F.transform(found, lambda v: F.regexp_replace(v, bare, "")))


def with_surrogates(text: Column, key: str) -> Column:
    """The text with every detected value replaced; NULL stays NULL, other texts stay as they are.

    Replacements of one text are checked against each other and against its real
    values: where two meet, the later one gets another attempt, so distinct
    values stay distinct. Repeated rows get the same result.
    """

    def replaced(found: Column, pattern: Column, given: Column) -> Column:
        def with_values(values: Column) -> Column:
            def with_first(first: Column) -> Column:
                def settled(name: Column, i: Column) -> Column:
                    taken = (F.array_position(first, name) <= i) | F.array_contains(values, name)
                    return F.when(taken, surrogate(F.get(values, i), key, i + 1, given)).otherwise(name)

                return _bound(F.transform(first, settled), in_place)

            def in_place(names: Column) -> Column:
                new = F.transform(found, lambda v: F.get(names, (F.array_position(values, v) - 1).cast("int")))
                parts = F.zip_with(F.split(text, pattern, -1), new, lambda part, name: F.concat(part, F.coalesce(name, F.lit(""))))
                return F.array_join(parts, "")

            return _bound(F.transform(values, lambda v: surrogate(v, key, F.lit(0), given)), with_first)

        return F.when(F.size(found) > 0, _bound(F.array_sort(F.array_distinct(found)), with_values)).otherwise(text)

    def with_persons(persons: Column) -> Column:
        given = F.transform(F.filter(persons, lambda v: v.contains(" ")), lambda v: F.substring_index(v, " ", 1))
        names = F.array_distinct(F.filter(F.split(F.array_join(persons, " "), " "), lambda v: v != ""))
        search = lambda pattern: _bound(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: replaced(found, pattern, given))
        return _bound(_pattern(text, names), lambda pattern: F.when(pattern == "", text).otherwise(search(pattern)))

    return _bound(names_of_persons(text), with_persons)
