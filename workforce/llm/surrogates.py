"""Replacing personal data by surrogates of the same kind and form.

Every distinct entity of the corpus gets one surrogate, drawn from a keyed hash: the same person or number is
replaced alike everywhere, and without the key nobody can tell what stood there. Numbers are permuted within
their form, so that no two get the same surrogate however many there are. Other surrogates are checked against
each other and against all real values, and drawn again, longer each time, until none collide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import merge
from hashlib import blake2b
from ipaddress import IPv4Address

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import Scratch

# Given names by script and gender; they find persons and replace each other.
GIVEN = {
    ("latin", "f"): (
        "Agnes Aisha Alexandra Alice Amanda Amelia Amina Amy Ana Andrea Angela Anita Anna Anne Antonia Barbara Beatriz "
        "Brigitte Camille Carla Carmen Carol Caroline Catherine Charlotte Chloe Christina Christine Claire Clara Claudia "
        "Cristina Deborah Diana Elena Elisabeth Elizabeth Emily Emma Eva Fatima Fiona Franziska Hannah Heike Helen Helena "
        "Ines Ingrid Isabel Isabella Jane Jennifer Jessica Joanna Julia Julie Karen Katharina Katherine Laura Lena Linda "
        "Lisa Louise Lucia Lucy Manon Margaret Maria María Marie Marta Martina Mary Mia Michelle Monica Monika Nadia "
        "Nancy Nicole Nina Olivia Patricia Paula Petra Pilar Priya Rachel Rebecca Renate Rosa Ruth Sabine Sandra Sara "
        "Sarah Silvia Sofia Sophie Susan Susanne Teresa Ursula Valentina Victoria Yasmin Zoe").split(),
    ("latin", "m"): (
        "Adam Ahmed Alan Albert Alejandro Alexander Ali Andreas Andrew Anthony Antoine Antonio Arthur Benjamin Bernard "
        "Brian Bruno Carlos Charles Christian Christopher Daniel David Diego Dieter Edward Eric Fabian Felix Fernando "
        "Francisco Frank François George Gerhard Giovanni Hans Hassan Heinrich Henri Henry Hugo Ibrahim Jack Jacques "
        "Jakob James Jan Javier Jean Jens Joe John Jonas Jorge Joseph José Juan Julien Jürgen Kevin Klaus Lars Leon Louis "
        "Lucas Luis Lukas Manuel Marco Mario Mark Markus Martin Matthew Matthias Max Michael Michel Miguel Mohamed "
        "Mohammed Nicolas Oliver Omar Oscar Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Raj Ralf Richard "
        "Robert Samuel Sebastian Sergio Simon Stefan Stephen Steven Thomas Tim Tobias Victor Walter Werner William "
        "Wolfgang").split(),
    ("cyrillic", "f"): (
        "Алина Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария "
        "Надежда Наталья Нина Оксана Ольга Полина Светлана София Тамара Татьяна Юлия").split(),
    ("cyrillic", "m"): (
        "Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Виктор Владимир Георгий Григорий Денис Дмитрий "
        "Евгений Иван Игорь Илья Кирилл Константин Максим Михаил Николай Олег Павел Пётр Роман Сергей Степан Юрий").split(),
}
# Syllables that surnames are made of.
SYLLABLES = {"latin": "ba del fin gar hol ker lan mor nel per ros sten tor val win zan".split(),
             "cyrillic": "ба вол гор дан зим кар лев мор ни пет ров сан тер чер шин яр".split()}
KIND_OF = {name: key for key, names in GIVEN.items() for name in names}
ENTITY = re.compile(r"""
    (?<![\w.+%-])(?P<email>[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)
  | (?i:password|passwd|pwd|secret|token|api[_-]?key)[\w-]{0,20}["']?\s*[:=]\s*["']?(?P<secret>[^\s"']{8,})
  | \b(?P<key>AKIA[0-9A-Z]{16})\b
  | (?<![\d.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)
  | (?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])
  | (?<![\w+])(?P<card>[3-6]\d{3}(?:[ -]?\d){9,15})(?!\w)
  | (?<![\w+])(?P<date>(?:19|20)\d\d(?P<d>[./-])[01]?\d(?P=d)[0-3]?\d|[0-3]?\d(?P<e>[./-])[0-3]?\d(?P=e)(?:19|20)\d\d)
      (?![./-]?\d)
  | (?<![\w+])(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]\d{2,4}){2,4}|\+\d{8,15})(?!\w)
""", re.VERBOSE)
# Where the kinds of ENTITY begin. Trying it at every character would take most of the time.
NUMBER_BEGINS = re.compile(r"[\d+(](?<!\d\d)")
EMAIL_BEGINS = re.compile(r"(?<![\w.+%-])[\w.+%-]++@")
SECRET_BEGINS = re.compile(r"(?i:passw|pwd|secre|token|api)|AKI")
# A text without any of these, in lower case, has no secret or key.
SECRET_WORDS = ("passw", "pwd", "secret", "token", "key", "akia")
# The next two patterns begin with fixed characters, as a search skips all others quickly.
CAPITALISED = re.compile(r"[^\W\d_a-zß-öø-ÿа-яё](?<![\w'’-].)(?:[\w'’-]*\w)?")
# What stands before a name, whatever the name is. It has to begin a word.
INTRODUCED = re.compile(
    r"(?:M(?:rs?|s|me|lle)\b\.?|Dr\b\.?|Prof\b\.?|Sra?\b\.?|Miss|Professor|Herrn?|Frau|Señora?|Monsieur|Madame|Господин|"
    r"Госпожа|господин|госпожа|г-н|г-жа|Dear|Name(?: is|:)|name(?: is|:)|Ich heiße|ich heiße|Me llamo|me llamo|Je m'appelle|"
    r"je m'appelle|Меня зовут|меня зовут|Signed(?: by|:)|signed(?: by|:)|Contact:|contact:)[ ]+(?=[^\W\d_a-z])")
WORD_EDGE = re.compile(r"\b")
# What a person does right after two capitalised words.
ACTS = tuple(f" {w} " for w in (
    "said says told asked wrote writes replied lives works worked joined signed called sagte sagt schrieb wohnt arbeitet "
    "dijo escribió vive trabaja dit écrit habite travaille сказал сказала написал написала живёт работает").split())
BETWEEN = {" ", " van ", " von ", " de ", " der ", " di ", " da ", " del ", " van der ", " van den ", " de la "}
DIGITS, HEX = "0123456789", "0123456789abcdef"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NUMBERS = ("card", "phone", "ssn")


def persons(text: str) -> list[tuple[str, int, int, str]]:
    """Mentions of persons, found by a known given name, by initials, by what introduces them or by what they do.

    Once a full name has been found, its surname alone is a mention of the same person: of the last one named
    before it, or else the first one named after it.
    """
    words = [(*m.span(), m[0]) for m in CAPITALISED.finditer(text)]
    introduced = {m.end() for m in INTRODUCED.finditer(text) if WORD_EDGE.match(text, m.start())}
    names, single, i = [], [], 0
    while i < len(words):
        start, end, word = words[i]
        last = i
        while last + 1 < len(words) and (words[last][2] in KIND_OF or len(words[last][2]) == 1 or last == i):
            gap = text[words[last][1]:words[last + 1][0]]
            if gap not in BETWEEN and not (len(words[last][2]) == 1 and gap in (".", ". ")):
                break
            last += 1
        stop, surname = words[last][1:]
        initial = last > i + 1 and len(words[i + 1][2]) == 1 and text[words[i + 1][1]] == "."
        if last > i and len(surname) > 1 and len(word) + len(surname) > 3 and (
                word in KIND_OF or start in introduced or initial or text.startswith(ACTS, stop)):
            names.append((start, stop, " ".join(text[start:stop].split()), surname))
            i = last + 1
        else:
            single.append((start, end, word))
            i += 1
    if not names and not introduced:
        return []
    by_surname: dict[str, list[tuple[int, str]]] = {}
    for start, _, name, surname in names:
        by_surname.setdefault(surname, []).append((start, name))
    found = [("person", start, stop, name) for start, stop, name, _ in names]
    for start, end, word in single:
        of = word if word in by_surname else re.sub(r"['’]?s$", "", word)
        if of in by_surname:
            before = [name for at, name in by_surname[of] if at < start]
            found.append(("person", start, start + len(of), before[-1] if before else by_surname[of][0][1]))
        elif start in introduced and len(word) > 1:
            found.append(("person", start, end, word))
    return found


def matches(text: str) -> Iterator[re.Match[str]]:
    """The matches of ``ENTITY`` in a text, which is tried only where one can begin."""
    begins = [NUMBER_BEGINS]
    if "@" in text:
        begins.append(EMAIL_BEGINS)
    folded = text.casefold()
    if any(word in folded for word in SECRET_WORDS):
        begins.append(SECRET_BEGINS)
    at = 0
    for begin in merge(*(pattern.finditer(text) for pattern in begins), key=re.Match.start):
        if begin.start() >= at and (found := ENTITY.match(text, begin.start())):
            yield found
            at = found.end()


def entities(text: str | None) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of the personal data in a text, in text order.

    Numbers are the same entity however they are spaced, e-mail addresses whatever their case. Dates, and groups
    of fewer than seven digits, are no phone numbers.
    """
    found = []
    for m in matches(text or ""):
        kind, value = m.lastgroup, m[m.lastgroup]
        if kind == "date" or (kind == "ip" and max(map(int, value.split("."))) > 255):
            continue
        same = re.sub(r"\D", "", value) if kind in NUMBERS else value.lower() if kind == "email" else value
        if kind == "ip":
            same = ".".join(str(int(n)) for n in value.split("."))
        if kind != "phone" or len(same) >= 7:
            found.append((kind, *m.span(kind), same))
    kept, at = [], 0
    for e in sorted(found + persons(text or ""), key=lambda e: (e[1], e[0] == "person")):
        if e[1] >= at:
            kept.append(e)
            at = e[2]
        elif kept[-1][0] == "person" and e[0] != "person":
            kept[-1], at = e, e[2]
    return kept


class Draw:
    """An endless stream of choices that the key and the entity decide."""

    def __init__(self, key: bytes, *parts: object):
        self.seed, self.count = "\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), 0
        self.key = blake2b(key).digest()

    def choose(self, options: str | list[str]) -> str:
        self.count += 1
        mark = blake2b(self.seed + b"\0%d" % self.count, key=self.key, digest_size=8).digest()
        return options[int.from_bytes(mark) % len(options)]

    def like(self, text: str) -> str:
        """Other letters and digits of the same classes in the same places."""
        hexadecimal = set(text) <= set(HEX)
        return "".join(self.choose(HEX) if hexadecimal else self.choose(DIGITS) if c in DIGITS else
                       self.choose(UPPER) if c.isupper() else self.choose(LOWER) if c.isalpha() else c for c in text)


def permuted(key: bytes, kind: str, number: int, digits: int) -> int:
    """Another number below 10 ** digits; different numbers get different ones, and none stays itself.

    A keyed Feistel network shuffles all numbers of that length; each takes the place of the one shuffled next to it.
    """
    high, low = 10 ** (digits // 2), 10 ** (digits - digits // 2)
    secret = blake2b(key).digest()

    def noise(turn: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{kind} {digits} {turn} {half}".encode(), key=secret, digest_size=16).digest())

    a, b = divmod(number, low)
    for turn in range(0, 8, 2):
        a = (a + noise(turn, b)) % high
        b = (b + noise(turn + 1, a)) % low
    a, b = divmod((a * low + b + 1) % (high * low), low)
    for turn in range(6, -1, -2):
        b = (b - noise(turn + 1, a)) % low
        a = (a - noise(turn, b)) % high
    return a * low + b


def check_digit(body: str) -> int:
    """The digit that makes a card number valid."""
    odd = [int(c) for c in body[::-1]]
    return -(sum(odd[1::2]) + sum(sum(divmod(2 * d, 10)) for d in odd[::2])) % 10


def surrogate(key: bytes, kind: str, value: str, turn: int) -> str:
    """The ``turn``-th replacement of an entity."""
    draw = Draw(key, kind, value, turn)
    if kind == "email":
        name, _, host = value.partition("@")
        longer = "".join(draw.choose(LOWER) for _ in range(turn))
        return f"{draw.like(name)}{longer}@{draw.like(host.split('.')[0])}.example.{draw.choose(['com', 'net', 'org'])}"
    if kind == "ip":
        number = permuted(key, kind, int(IPv4Address(value)), 10)
        while number >= 1 << 32:  # leads back into the addresses, to a different one for each
            number = permuted(key, kind, number, 10)
        return str(IPv4Address(number))
    if kind == "card":
        # A valid number stays valid, and an invalid one as far from it.
        body = value[0] + f"{permuted(key, kind + value[0], int(value[1:-1]), len(value) - 2):0{len(value) - 2}}"
        return body + str((check_digit(body) + int(value[-1]) - check_digit(value[:-1])) % 10)
    if kind in NUMBERS:
        return value[0] + f"{permuted(key, kind + value[0], int(value[1:]), len(value) - 1):0{len(value) - 1}}"
    if kind == "key":
        return "AKIA" + "".join(draw.choose(UPPER + DIGITS[2:8]) for _ in value[4:])
    if kind == "person":
        given = value.split(" ")[0]
        script = "cyrillic" if "Ѐ" <= value[-1] <= "ӿ" else "latin"
        script, gender = KIND_OF.get(given) or (script, draw.choose(["f", "m"]))
        surname = "".join(draw.choose(SYLLABLES[script]) for _ in range(3 + turn // 4)).capitalize()
        return f"{draw.choose(GIVEN[script, gender])} {surname}" if " " in value else surname
    return draw.like(value) + "".join(draw.choose(LOWER) for _ in range(turn))


def written_like(kind: str, mention: str, value: str) -> str:
    """The surrogate of a number in the mention's punctuation, or of a person by surname if the mention is one."""
    if kind == "person" and not re.search(r"[\s.]", mention):
        return value.split(" ")[-1]
    if kind not in NUMBERS:
        return value
    digits = iter(value)
    return "".join(next(digits) if c.isdecimal() else c for c in mention)


def assign(values: DataFrame, key: bytes, scratch: Scratch) -> DataFrame:
    """(kind, value, surrogate) with distinct surrogates.

    Permuted kinds are distinct as they are. The others are drawn until none is a real value or taken.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(surrogate=[surrogate(key, *row) for row in zip(b["kind"], b["value"], b["turn"], strict=True)])

    schema = "kind string, value string, turn int, surrogate string"
    everything = scratch.store(values)
    fixed = F.col("kind").isin(*NUMBERS, "ip")
    settled = scratch.store(everything.where(fixed).withColumn("turn", F.lit(0)).mapInPandas(run, schema).drop("turn"))
    values = everything.where(~fixed)
    pending, turn = values.withColumn("turn", F.lit(0)), 0
    real = values.select("kind", F.col("value").alias("surrogate"))
    while True:
        drawn = scratch.store(pending.mapInPandas(run, schema))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        free = first.join(real, ["kind", "surrogate"], "left_anti").join(settled, ["kind", "surrogate"], "left_anti")
        free = scratch.store(free.select("kind", "value", "surrogate"))
        settled = settled.unionByName(free)
        pending = drawn.join(free, ["kind", "value"], "left_anti")
        if pending.isEmpty():
            return settled
        turn += 1
        pending = pending.select("kind", "value", F.lit(turn).alias("turn"))


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the personal data in ``text`` and add ``n_replaced``, the number of replaced mentions.

    All other columns stay; an existing ``n_replaced`` is replaced. Null and empty texts stay as they are. The
    result depends on the key and the set of entities only, so reruns agree.
    """
    scratch = Scratch(docs.sparkSession, "surrogates")
    kept = docs.drop("n_replaced")

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,value:string>>")
    def detect(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "value")
        return texts.map(lambda t: [dict(zip(names, e, strict=True)) for e in entities(t)])

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([replaced(*row) for row in zip(texts, found, known, strict=True)], dtype=object)

    # Stored rows keep their number, so it can join them with their surrogates.
    searched = scratch.store(kept.select(F.struct(*kept.columns).alias("doc"), detect("text").alias("found"),
                                         F.monotonically_increasing_id().alias("row")))
    mentions = searched.select("row", F.explode("found").alias("e")).select("row", "e.kind", "e.value").distinct()
    new = assign(mentions.select("kind", "value").distinct(), key, scratch)
    known = mentions.join(new, ["kind", "value"]).groupBy("row").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("known"))
    clean = searched.where(F.size("found") == 0).select("doc.*", F.lit(0).alias("n_replaced"))
    changed = searched.where(F.size("found") > 0).join(known, "row").select(
        *(replace("doc.text", "found", "known").alias(c) if c == "text" else F.col("doc")[c].alias(c)
          for c in kept.columns), F.size("found").alias("n_replaced"))
    return clean.unionByName(changed)


def replaced(text: str, found: list[dict], known: list[dict]) -> str:
    """The text with every found entity written as its surrogate."""
    new = {(k["kind"], k["value"]): k["surrogate"] for k in known}
    parts, at = [], 0
    for e in found:
        parts += [text[at:e["start"]], written_like(e["kind"], text[e["start"]:e["end"]], new[e["kind"], e["value"]])]
        at = e["end"]
    return "".join([*parts, text[at:]])
