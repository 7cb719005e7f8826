"""Replace personal data by keyed surrogates of the same kind and format, with SQL functions only.

The same entity gets the same surrogate everywhere, whatever its punctuation or case, so
texts keep who is who; without the key the original cannot be found. Digits stay digits,
letters keep their case, addresses stay addresses, and names keep gender and script.
Surrogates are checked over the whole corpus: one that two entities would share, or that
is itself an original, is drawn again. People with one last name keep sharing one, and
their first names are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenure.llm.store import written

#: A capitalised name, which apostrophes and hyphens may divide: O'Neil, Jean-Paul.
NAME = r"\p{Lu}['’]?\p{L}++(?:['’-]\p{L}++)*+"
#: Titles that announce a name.
TITLES = "Mrs?|Ms|Mx|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|Señora|Señorita|Señor|Sra|Sr|Г-н|Г-жа"
#: What is looked for, in this order.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}+(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
    r"|(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])"
    r"|(?<![0-9+./-])0[0-9]{2,4}[ /][0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "person": rf"(?<!\p{{L}})(?:{TITLES})\.? {NAME}(?: (?:{NAME}|\p{{Lu}}\.)){{0,3}}",
}
ANY = "|".join(PATTERNS.values())
#: Kind of the entities that tell people with one last name apart.
FULL_NAME = "full name"
#: Every match of a pattern holds one of these; texts without them need no closer look.
HINT = "@|[0-9][0-9.]|[0-9A-Fa-f]{12}|M[rsxlm]|Miss|Dr|Prof|Herr|Frau|Monsieur|Mad|Señor|Sr|Г-"

FEMALE = r"^(?:Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Mme|Mlle|Señora|Señorita|Sra|Г-жа)(?!\p{L})"
#: Sixteen common first names for each script and gender; where they clash, names are invented.
FIRST_NAMES = {
    ("latin", "male"): "Adam Ben Carl David Emil Felix Georg Hugo Ivan Jan Karl Leo Max Noah Oscar Paul",
    ("latin", "female"): "Anna Bella Clara Diana Emma Flora Greta Helena Ida Julia Klara Lena Maria Nora Olivia Paula",
    ("cyrillic", "male"): "Алексей Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Сергей Юрий",
    ("cyrillic", "female"): "Алла Вера Галина Дарья Елена Жанна Зоя Ирина Ксения Лариса Мария Нина Ольга Полина Софья Юлия",
}
#: Last letters of invented first names.
ENDINGS = {("latin", "male"): "n", ("latin", "female"): "a", ("cyrillic", "male"): "н", ("cyrillic", "female"): "а"}
CYRILLIC = r"\p{IsCyrillic}"
HEX = "0123456789abcdef"
#: Letters for each hexadecimal digit: consonants and vowels by script.
SOUNDS = {"latin": ("bcdfghjklmnprstv", "aeiouaeiouaeioua"), "cyrillic": ("бвгджзклмнпрстфх", "аеиоуаеиоуаеиоуа")}


def _found(text: Column) -> Column:
    """All entities of a text in order."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def kind_of(entity: Column) -> Column:
    """Which pattern the whole entity matches."""
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        bare = pattern.replace(r"(?<![\p{L}\p{N}._%+-])", "")
        found = F.when(entity.rlike(f"^(?:{bare})$"), kind).otherwise(found)
    return found


def core_of(entity: Column, kind: Column) -> Column:
    """What makes two mentions the same entity: digits or lower-cased text. People are told apart by `surnames` and `person_of`."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return (
        F.when(kind.isin("phone", "card", "social"), digits)
        .otherwise(F.lower(F.regexp_replace(entity, " ", "")))
    )


def _digest(key: str, kind: Column, core: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\u001f", F.lit(key), kind, core, attempt.cast("string")), 512)


def _spell(digest: Column, script: str, length: int) -> Column:
    """An invented word of alternating vowels and consonants."""
    hard, soft = (F.translate(digest, HEX, letters) for letters in SOUNDS[script])
    return F.concat(*(F.substring(hard if k % 2 else soft, k, 1) for k in range(1, length + 1)))


def _name(word: Column, digest: Column) -> Column:
    """A capitalised invented last name in the script of `word`."""
    return F.initcap(F.when(word.rlike(CYRILLIC), _spell(digest, "cyrillic", 8)).otherwise(_spell(digest, "latin", 8)))


def person_of(entity: Column) -> Column:
    """Gender, first and last name of a mention with a first name: who it is, whatever the title."""
    words = F.split(entity, " ")
    return F.concat_ws(" ", F.when(entity.rlike(FEMALE), "female").otherwise("male"), words[1], F.element_at(words, -1))


def surnames(entity: Column) -> Column:
    """Every name after the first one, middle names included, or the only name."""
    words = F.split(entity, " ")
    first = F.least(F.size(words), F.lit(3))
    return F.slice(words, first, F.size(words) - first + 1)


def _first_name(person: Column, digest: Column, attempt: Column) -> Column:
    """A first name of the person's gender and script: a common one at first, then an invented one."""
    place = F.conv(F.substring(digest, 20, 1), 16, 10).cast("int") + 1

    def draw(script: str, gender: str) -> Column:
        common = F.element_at(F.array(*map(F.lit, FIRST_NAMES[script, gender].split())), place)
        return F.when(attempt == 0, common).otherwise(F.initcap(F.concat(_spell(digest, script, 7), F.lit(ENDINGS[script, gender]))))

    def by_gender(script: str) -> Column:
        return F.when(person.startswith("female "), draw(script, "female")).otherwise(draw(script, "male"))

    return F.when(F.split(person, " ")[1].rlike(CYRILLIC), by_gender("cyrillic")).otherwise(by_gender("latin"))


def _respell(text: Column, digest: Column, letters: str) -> Column:
    """Every digit and letter replaced by one of its own class; the n-th of them depends on n and the digest alone."""
    digits = F.translate(digest, "abcdef", "012345")
    small = F.translate(digest, HEX, letters)

    def swap(char: Column, at: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(text, F.lit(1), at), r"[^\p{L}\p{N}]", "")) % 128 + 1
        pick = lambda source: F.substring(source, place, F.lit(1))
        return (
            F.when(char.rlike("[0-9]"), pick(digits)).when(char.rlike(r"\p{Lu}"), F.upper(pick(small))).when(char.rlike(r"\p{L}"), pick(small)).otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), swap), "")


def surrogate(entity: Column, kind: Column, digest: Column) -> Column:
    """The replacement in the entity's own format; of people, of a single last or middle name."""
    octets = [F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10) for k in range(4)]
    host = F.concat(F.substring(F.translate(digest, HEX, SOUNDS["latin"][0]), 100, 10), F.lit(".example.com"))
    last = _name(entity, digest)
    name = F.when(entity.endswith("."), F.concat(F.substring(last, 1, 1), F.lit(".")))
    name = name.when(entity.contains("-"), F.concat(last, F.lit("-"), _name(entity, F.substring(digest, 33, 64)))).otherwise(last)
    respelled = _respell(entity, digest, SOUNDS["latin"][0])
    country = F.when(entity.startswith("+"), 2).otherwise(1)
    return (
        F.when(kind == "email", F.concat(_respell(F.substring_index(entity, "@", 1), digest, SOUNDS["latin"][0]), F.lit("@"), host))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "secret", _respell(entity, digest, "abcdefabcdefabcd"))
        .when(kind == "person", name)
        .when(kind == "phone", F.concat(F.substring(entity, F.lit(1), country), F.substring(respelled, country + 1, F.length(entity))))
        .otherwise(respelled)
    )


def _drawn(kind: Column, core: Column, digest: Column, attempt: Column) -> Column:
    """What no two entities of a kind may share. First names are compared among people with one last name."""
    words = F.split(core, " ")
    named = F.concat_ws(" ", words[0], _first_name(core, digest, attempt), words[2])
    return F.when(kind == FULL_NAME, named).otherwise(surrogate(core, kind, digest))


def _redraws(entities: DataFrame, key: str) -> DataFrame:
    """Entities (kind, core) whose first surrogate would clash, with the attempt that does not."""
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        digest = _digest(key, F.col("kind"), F.col("core"), F.col("attempt"))
        drawn = drawn.withColumn("drawn", _drawn(F.col("kind"), F.col("core"), digest, F.col("attempt")))
        shared = drawn.groupBy("kind", "drawn").agg(F.min(F.struct("attempt", "core"))["core"].alias("keeper"), F.count("*").alias("n"))
        shared = shared.where("n > 1").select("kind", "drawn", "keeper")
        taken = drawn.select("kind", "drawn").join(entities.withColumnRenamed("core", "drawn"), ["kind", "drawn"], "left_semi")
        clashes = written(shared.unionByName(taken.distinct().withColumn("keeper", F.lit(None).cast("string"))), "clashes")
        if clashes.isEmpty():
            return drawn.where("attempt > 0").select("kind", "core", "attempt")
        again = clashes.groupBy("kind", "drawn").agg(F.when(F.count("keeper") == F.count("*"), F.max("keeper")).alias("keeper"), F.lit(1).alias("clash"))
        lost = F.col("clash").isNotNull() & ~F.coalesce(F.col("keeper") == F.col("core"), F.lit(False))
        drawn = drawn.join(again, ["kind", "drawn"], "left").select("kind", "core", (F.col("attempt") + F.when(lost, 1).otherwise(0)).alias("attempt"))
        drawn = written(drawn, "surrogates")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in `text`, and `n_replaced`, the number of places replaced.

    Found are e-mail addresses, hexadecimal secrets of 32 digits or more, IBANs, card numbers,
    social security numbers (123-45-6789), IPv4 addresses, phone numbers with + and country
    code or written (743) 555-3824, 743-555-3824, 743.555.3824 or 030 1234567, and one to four
    names after a title (TITLES). Titles that fit anyone, such as Dr, get male first names.

    Null texts stay null with 0 places. All other columns are kept; one named n_replaced is
    replaced. doc_id need not be unique. Keep `key` secret and the same for tables that
    must agree; after a change of the corpus a redrawn surrogate may differ.
    """
    found = docs.select("doc_id", F.explode(F.array_distinct(_found(F.col("text")))).alias("entity")).withColumn("kind", kind_of(F.col("entity")))
    entity = F.array(F.struct("kind", core_of(F.col("entity"), F.col("kind")).alias("core")))
    names = F.transform(surnames(F.col("entity")), lambda name: F.struct("kind", name.alias("core")))
    person = F.struct(F.lit(FULL_NAME).alias("kind"), person_of(F.col("entity")).alias("core"))
    full = F.when(F.size(F.split("entity", " ")) > 2, F.array(person)).otherwise(F.slice(F.array(person), 1, 0))
    entities = F.when(F.col("kind") == "person", F.concat(names, full)).otherwise(entity)
    mentions = written(found.select("doc_id", F.explode(entities).alias("e")).select("doc_id", "e.kind", "e.core"), "mentions")
    redraws = written(_redraws(mentions.select("kind", "core").distinct(), key), "redraws")
    docs = docs.drop("n_replaced")
    attempts = F.lit(None).cast("map<string, int>")
    if not redraws.isEmpty():
        entry = F.struct(F.concat_ws(":", "kind", "core"), "attempt")
        per_doc = mentions.join(redraws, ["kind", "core"]).groupBy("doc_id").agg(F.map_from_entries(F.collect_set(entry)).alias("_attempts"))
        per_doc = written(per_doc.withColumnRenamed("doc_id", "_id"), "redraws")
        docs, attempts = docs.join(per_doc, F.col("doc_id") == F.col("_id"), "left").drop("_id"), F.col("_attempts")

    def attempt_of(kind: Column, core: Column) -> Column:
        return F.coalesce(F.try_element_at(attempts, F.concat_ws(":", kind, core)), F.lit(0))

    def first_name(entity: Column) -> Column:
        kind, person = F.lit(FULL_NAME), person_of(entity)
        attempt = attempt_of(kind, person)
        return F.when(F.size(F.split(entity, " ")) > 2, _first_name(person, _digest(key, kind, person, attempt), attempt))

    def replaced(entity: Column) -> Column:
        def name(word: Column) -> Column:
            kind = F.lit("person")
            return surrogate(word, kind, _digest(key, kind, word, attempt_of(kind, word)))

        def of(x: Column) -> Column:
            kind, core = x["kind"], x["core"]
            person = F.concat_ws(" ", F.split(entity, " ")[0], first_name(entity), F.array_join(F.transform(surnames(entity), name), " "))
            return F.when(kind == "person", person).otherwise(surrogate(entity, kind, _digest(key, kind, core, attempt_of(kind, core))))

        kind = kind_of(entity)
        known = F.struct(kind.alias("kind"), core_of(entity, kind).alias("core"))
        return F.transform(F.array(known), of)[0]

    def rebuilt(parts: Column) -> Column:
        """Texts between entities, each followed by the next surrogate."""
        new = F.concat(F.transform(parts["found"], replaced), F.array(F.lit("")))
        text = F.array_join(F.zip_with(F.split(parts["text"], ANY, -1), new, lambda a, b: F.concat(a, b)), "")
        n = F.size(parts["found"]).cast("long")
        return F.struct(F.when(n > 0, text).otherwise(parts["text"]).alias("text"), F.greatest(n, F.lit(0)).alias("n"))

    parts = F.struct(F.col("text").alias("text"), _found(F.col("text")).alias("found"))
    done = docs.withColumn("_new", F.transform(F.array(parts), rebuilt)[0])
    return done.withColumns({"text": F.col("_new.text"), "n_replaced": F.col("_new.n")}).drop("_new", "_attempts")
