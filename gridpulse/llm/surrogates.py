"""Replace personal data by keyed surrogates of the same type and format."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import free_name, read_documents, row_key, stored, whole_text

#: Titles before names, by the gender they tell, and those that may follow another title.
TITLES = {
    "woman": "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Señorita|Sra|Srta|Dra|Signora|Г-жа",
    "man": "Mr|Herr|Monsieur|Señor|Sr|Signor|Г-н",
    "person": "Dr|Prof|Professor",
}
TITLE = {gender: rf"(?<!\p{{L}})(?:{titles})\.?(?: (?:Dr|Prof)\.?(?= ))*" for gender, titles in TITLES.items()}
#: One name or initial, also with an apostrophe or a hyphen inside, and the small words that come before family names.
NAME = r"(?:(?:van|von|der|den|de|del|della|di|da|du|la|le|bin|al) ){0,3}+\p{Lu}(?:\.|[\p{L}\p{M}]*+(?:(?:['’](?=\p{Lu})|-)[\p{L}\p{M}]++)*+)"

#: What counts as personal, tried in this order at each place of a text. Runs without blanks are
#: entered at their start only and never given back, so the search takes time in proportion to the text.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+\p{M}-])[\p{L}\p{N}._%+\p{M}-]++@[\p{L}\p{N}\p{M}-]++(?:\.[\p{L}\p{N}\p{M}-]++)++",
    "secret": r"(?<=(?:password|passwd|secret|token|api_key|apikey)\s{0,3}[=:]\s{0,3}[\x22']?)[A-Za-z0-9_+/-]{6,}|AKIA[0-9A-Z]{16}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "ip6": r"(?<![\p{L}\p{N}:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d.-])\d{3}([.-])\d{3}\1\d{4}(?![.-]?\d)",
    "id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?!-?\d)",
    # Cards start with 2 to 6. Times in milliseconds start with 1, numbers of books with 9.
    "card": r"(?<!\d)(?<!\d[ -])[2-6](?:[ -]?\d){12,18}(?!\d)",
} | {gender: rf"{title} {NAME}(?: {NAME}){{0,3}}+" for gender, title in TITLE.items()}
GENDERS = tuple(TITLES)
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Given names and parts of family names for people, by script.
NAMES = {
    ("woman", "latin"): "Anna Clara Elena Ida Julia Laura Maria Nora Rosa Sofia Teresa Vera",
    ("man", "latin"): "Adam Bruno Carl Daniel Emil Felix Hugo Leo Martin Oscar Paul Victor",
    ("person", "latin"): "Alex Andrea Chris Dominique Jamie Kim Luca Nicola Robin Sam Sascha Toni",
    ("woman", "cyrillic"): "Анна Вера Дарья Елена Ирина Лариса Мария Нина Ольга София",
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Иван Кирилл Лев Максим Олег Павел",
    ("person", "cyrillic"): "Валя Женя Саша Шура",
}
SYLLABLES = {"latin": "ba del fen gor hal kim lan mor nel par rin sol tam ven wil zan", "cyrillic": "ба вел гор дан жен зор кам лин мор нел пар рин сол там фен шан"}

#: Characters that stand in for each other, so that script and case stay.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâäçèéêëíîïñóôöùúûü", "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"]

#: Replacements for all other letters, marks and digits: the first class that has the character counts.
OTHER_LETTERS = {
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"[\p{IsGreek}&&\p{L}]": "αβγδεζηθικλμνξοπρστυφχψω",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"[\p{IsCyrillic}&&\p{L}]": "абвгдежзиклмнопрстуфхцчшэюя",
    r"[\p{IsArabic}&&\p{L}]": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"[\p{IsHebrew}&&\p{L}]": "אבגדהוזחטיכלמנסעפצקרשת",
    r"[\p{IsDevanagari}&&\p{L}]": "कखगघचछजझटठडढतथदधनपफबभमयरलवशषसह",
    r"[\p{IsThai}&&\p{L}]": "กขคงจชซญดตถทธนบปผพฟมยรลวสหอ",
    r"[\p{IsHan}&&\p{L}]": "安白成德方高光国海和华江金林明南平清山文新阳永玉正中",
    r"[\p{IsHiragana}&&\p{L}]": "あいうえおかきくけこさしすせそたちつてとなにぬねのはひふへほまみむめも",
    r"[\p{IsKatakana}&&\p{L}]": "アイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホマミムメモ",
    r"[\p{IsHangul}&&\p{L}]": "가나다라마바사아자차카타파하고노도로모보소오조초코토포호",
    r"\p{N}": "0123456789",
    r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"[\p{L}\p{M}]": "abcdefghijklmnopqrstuvwxyz",
}

#: Any title, a name with a title, and where words begin and end.
ANY_TITLE = "^(?:" + "|".join(TITLE.values()) + ") "
TITLED = "^(?:" + "|".join(PATTERNS[g] for g in GENDERS) + ")$"
WORD_EDGES = r"(?<![\p{L}\p{M}])(?=\p{L})|(?<=[\p{L}\p{M}])(?![\p{L}\p{M}])"


def _names_of(person: Column) -> Column:
    """The names of a titled person, without the title."""
    return F.split(F.regexp_replace(person, ANY_TITLE, ""), " ")


def _pick(options: str, *seed: Column) -> Column:
    """One of some words, or characters of one word, chosen by a hash."""
    words = options.split() if " " in options else options
    place = (F.pmod(F.xxhash64(*seed), F.lit(len(words))) + 1).cast("int")
    return F.substr(F.lit(words), place, F.lit(1)) if words is options else F.element_at(F.array(*map(F.lit, words)), place)


def _reshape(text: Column, seed: Column) -> Column:
    """The text with each letter and digit replaced by one of its alphabet or script."""

    def swap(char: Column, place: Column) -> Column:
        choice = F.lit(None).cast("string")
        for alphabet in ALPHABETS:
            choice = F.when(F.instr(F.lit(alphabet), char) > 0, _pick(alphabet, seed, place)).otherwise(choice)
        other = char
        for letters, alphabet in reversed(OTHER_LETTERS.items()):
            other = F.when(char.rlike(letters), _pick(alphabet, seed, place)).otherwise(other)
        return F.coalesce(choice, other)

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def _checksum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10


def surrogate(entity: Column, kind: Column, key: str, attempt: int) -> Column:
    """A surrogate that depends on the secret key, the entity and the attempt.

    People's names come in parts: of the kind ``family``, or one of :data:`GENDERS` for given names.

    The first three attempts keep the length. Later ones add characters, so that
    an entity without letters and digits changes too and no format runs out.
    """
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), entity), 256)
    more = max(0, attempt - 2)
    more_letters, more_digits = (_reshape(F.lit(c * more), F.concat(seed, F.lit("+"))) if more else F.lit("") for c in "a0")
    reshaped = _reshape(entity, seed)
    email = F.concat(more_letters, _reshape(F.substring_index(entity, "@", 1), seed), F.lit("@"), _reshape(F.substring_index(F.substring_index(entity, "@", -1), ".", 1), seed), F.lit(".example.com"))
    ip = F.concat_ws(".", *[(F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)])
    hexadecimal = F.transform(F.split(entity, ""), lambda c, i: F.when(c == ":", c).otherwise(_pick("0123456789abcdef", seed, i)))
    code = F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ .(-]))?", 0)  # the country stays
    phone = F.concat(code, _reshape(F.regexp_replace(entity, r"^\+\d{1,3}(?=[ .(-])", ""), seed), more_digits)
    body = F.regexp_replace(F.regexp_replace(reshaped, r"\d$", "0"), r"\D", "")
    valid = _checksum(F.regexp_replace(entity, r"\D", "")) == 0
    last = F.when(valid, (10 - _checksum(body)) % 10).otherwise((11 - _checksum(body)) % 10)
    card = F.concat(F.regexp_replace(reshaped, r"\d$", ""), last.cast("string"))
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    for letters, syllables in SYLLABLES.items():
        family = F.initcap(F.concat(*[_pick(syllables, seed, F.lit(i)) for i in range(3 + attempt)]))
        name = F.when((kind == "family") & (script == letters), family).otherwise(name)
        for gender in GENDERS:
            given = F.concat(_pick(NAMES[gender, letters], seed), *[_pick(syllables, seed, F.lit(i)) for i in range(attempt)])
            name = F.when((kind == gender) & (script == letters), given).otherwise(name)
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", ip)
        .when(kind == "ip6", F.array_join(hexadecimal, ""))
        .when(kind.isin("phone", "id"), phone)
        .when(kind == "card", card)
        .when(kind.isin("family", *GENDERS), name)
        .otherwise(F.concat(reshaped, more_letters))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``entity``, no two alike and none a real entity.

    Given and family names draw by themselves, so a person keeps the family name
    where the given name is left out. Of those that draw the same surrogate the
    first keeps it; the others, and those that drew a value that occurs in the
    texts, draw again.
    """
    kind = F.lit("secret")
    for name, pattern in reversed(PATTERNS.items()):
        if name != "secret":
            kind = F.when(F.col("entity").rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    whole = stored(entities.select("entity").distinct().withColumn("kind", kind), "surrogates-entities")
    titled, names = F.col("kind").isin(*GENDERS), _names_of(F.col("entity"))
    family = F.array(F.struct(F.element_at(names, -1).alias("entity"), F.lit("family").alias("kind")))
    given = F.transform(F.slice(names, 1, F.size(names) - 1), lambda n: F.struct(n.alias("entity"), F.col("kind").alias("kind")))
    parts = F.when(titled, F.concat(family, given)).otherwise(F.array(F.struct("entity", "kind")))
    real = stored(whole.select(F.explode(parts).alias("part")).select("part.*").distinct(), "surrogates-parts")
    pending, done, attempt = real, None, 0
    while not pending.isEmpty():
        drawn = stored(pending.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), key, attempt)), "surrogates-drawn")
        free = drawn.join(real.select(F.col("entity").alias("surrogate")), "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        settled = free.groupBy("surrogate").agg(F.min(F.struct("entity", "kind")).alias("part")).select("part.*", "surrogate")
        done = stored(settled if done is None else done.union(settled), "surrogates-settled")
        pending = stored(drawn.select("entity", "kind").join(done, ["entity", "kind"], "left_anti"), "surrogates-pending")
        attempt += 1
    if done is None:
        return whole.select("entity", F.col("kind").alias("surrogate"))
    people = whole.where(titled).select("entity", "kind", F.posexplode(names).alias("place", "name"), F.size(names).alias("n"))
    people = people.withColumn("kind", F.when(F.col("place") == F.col("n") - 1, "family").otherwise(F.col("kind")))
    people = people.join(done.withColumnRenamed("entity", "name"), ["name", "kind"]).groupBy("entity").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    renamed = F.concat(F.regexp_extract("entity", ANY_TITLE, 0), F.array_join("new.surrogate", " "))
    return done.where(~F.col("kind").isin("family", *GENDERS)).select("entity", "surrogate").union(people.select("entity", renamed))


def _name_words(people: Column) -> Column:
    """The names of titled people, each with its surrogate, without initials and small words."""
    pairs = F.transform(people, lambda p: F.zip_with(_names_of(p["person"]), _names_of(p["surrogate"]), lambda a, b: F.struct(a.alias("word"), b.alias("new"))))
    return F.array_distinct(F.filter(F.flatten(pairs), lambda n: n["word"].rlike(r"^\p{Lu}['’]?\p{L}")))


def _rename(text: Column, names: Column) -> Column:
    """The text with each word that is one of some names replaced, first those of several parts."""
    whole = F.aggregate(F.filter(names, lambda n: n["word"].rlike("['’-]")), text, lambda t, n: F.replace(t, n["word"], n["new"]))
    renamed = F.transform(F.split(whole, WORD_EDGES, -1), lambda w: F.coalesce(F.get(names["new"], (F.array_position(names["word"], w) - 1).cast("int")), w))
    return F.when(F.size(names) > 0, F.array_join(renamed, "")).otherwise(text)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced, all other columns as they are.

    An entity gets the same surrogate wherever it occurs and different entities
    get different ones. E-mail and IP addresses, phone, identity and card numbers,
    credentials after a key word, and names after a title are recognised. The
    names of people with a title are also replaced where they stand without one
    in the same text, before or after. Surrogates keep type, length classes,
    separators, letter case and script; names also the gender of their title,
    card numbers their checksum. Without ``key`` they can't be traced back. A
    missing text stays missing.
    """
    key_name, found, new = free_name(docs, "key"), free_name(docs, "found"), free_name(docs, "new")
    names = free_name(docs, "names")
    searched = docs.withColumn(key_name, row_key()).withColumn(found, F.regexp_extract_all(whole_text(), F.lit(ENTITY), F.lit(0)))
    searched = stored(searched, "surrogates-searched")
    # Only documents with personal data take part in the joins; the others stay where they are.
    personal, clean = searched.where(F.size(found) > 0), searched.where(F.size(found) == 0)
    places = personal.select(F.col(key_name).alias("key"), F.col(found).alias("found")).distinct().select("key", F.posexplode("found").alias("place", "entity"))
    pairs = places.join(assign_surrogates(places, key), "entity")
    lists = pairs.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate", F.when(F.col("entity").rlike(TITLED), F.col("entity")).alias("person")))).alias("new"))
    people = F.filter("new", lambda n: n["person"].isNotNull())
    lists = stored(lists.select(F.col("key").alias(key_name), F.col("new.surrogate").alias(new), _name_words(people).alias(names)), "surrogates-lists")
    rest = F.split("text", ENTITY, -1)
    text = F.array_join(F.zip_with(rest, F.col(new), lambda a, b: F.concat(_rename(a, F.col(names)), F.coalesce(b, F.lit("")))), "")
    columns = ["`" + c.replace("`", "``") + "`" for c in docs.columns]
    return clean.select(*columns).union(personal.join(lists, key_name).withColumn("text", text).select(*columns))


def secret_key(spark: SparkSession) -> str:
    """The key in the session setting ``gridpulse.surrogates.key``, else a new random one.

    Set it to get the same surrogates on every run, and keep it as secret as the texts.
    """
    return spark.conf.get("gridpulse.surrogates.key", None) or secrets.token_hex(32)


def replace_personal_data_job(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """The documents table with personal data replaced."""
    return replace_personal_data(read_documents(spark, tables_dir), key or secret_key(spark))
