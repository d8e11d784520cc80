"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression over the text's words and lines, so the filter runs
inside the scan's stage without user functions and without a shuffle.

Defined results: a null text has no words and fails the base rules, as an empty text does;
repeated rows are judged alike; only the key and text columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Frequent function words: English, French, German, Spanish, and then one line a language.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be",
    "de", "la", "le", "et", "les", "des", "un", "une", "du", "que", "en", "est", "pour", "dans", "par",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "auf", "ist", "im", "dem", "nicht",
    "el", "los", "las", "y", "a", "del", "se", "por", "con", "una", "su", "para", "al", "lo",
    "o", "os", "as", "e", "do", "da", "dos", "em", "um", "uma", "não", "com", "mais", "na", "no",  # Portuguese
    "il", "di", "che", "è", "per", "non", "sono", "della", "del", "gli", "nel", "si", "più", "da",  # Italian
    "het", "een", "van", "dat", "niet", "op", "te", "zijn", "voor", "met", "ook", "maar", "er",  # Dutch
    "och", "att", "det", "som", "på", "är", "av", "för", "inte", "till", "ett", "om", "han",  # Swedish
    "og", "at", "af", "til", "ikke", "er", "jeg", "har", "på", "som", "den", "et", "å", "var",  # Danish, Norwegian
    "i", "w", "z", "na", "nie", "się", "że", "do", "jest", "to", "o", "jak", "od", "po", "ale",  # Polish
    "se", "že", "je", "v", "s", "ve", "by", "jako", "která", "který", "jsou", "ale", "pro", "za",  # Czech
    "și", "în", "nu", "cu", "este", "care", "pe", "mai", "sau", "din", "să", "o", "la",  # Romanian
    "az", "és", "hogy", "nem", "egy", "ez", "meg", "is", "volt", "mint", "csak", "még",  # Hungarian
    "ja", "on", "ei", "että", "se", "oli", "hän", "mutta", "ovat", "kun", "myös", "tai",  # Finnish
    "ve", "bir", "bu", "için", "ile", "da", "de", "çok", "olarak", "daha", "gibi", "ama", "ne",  # Turkish
    "yang", "dan", "di", "ini", "itu", "untuk", "dengan", "tidak", "dari", "pada", "ke", "adalah",  # Indonesian
    "và", "của", "là", "có", "không", "được", "cho", "một", "các", "những", "trong", "đã", "với",  # Vietnamese
    "и", "в", "не", "на", "что", "с", "по", "как", "это", "к", "у", "из", "за", "он", "от", "но",  # Russian
    "і", "й", "та", "що", "з", "до", "як", "це", "є", "від", "його", "для", "або",  # Ukrainian
    "да", "се", "е", "от", "за", "са", "като", "ще", "си", "това", "су", "је", "у",  # Bulgarian, Serbian
    "και", "το", "να", "η", "ο", "της", "του", "με", "για", "την", "είναι", "που", "στο", "από",  # Greek
    "في", "من", "على", "إلى", "أن", "عن", "هذا", "ما", "التي", "لا", "مع", "كان",  # Arabic
    "و", "به", "از", "که", "این", "را", "با", "است", "در", "برای", "آن",  # Persian
    "של", "את", "על", "לא", "הוא", "זה", "עם", "גם", "אני", "כי", "היא", "או",  # Hebrew
    "के", "में", "की", "है", "और", "से", "का", "को", "पर", "यह", "हैं", "नहीं",  # Hindi
)

# A letter of the scripts that these languages are written in.
COVERED_LETTER = r"[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}\p{IsArabic}\p{IsHebrew}\p{IsDevanagari}]"

# Measure, least value kept, greatest value kept (None: no bound).
THRESHOLDS = (
    ("mean_word_chars", 2.0, 14.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_share", 0.02, None),
    ("dup_line_share", None, 0.30),
    ("letter_word_share", 0.70, None),
    ("exclaimed_word_share", None, 0.30),
    ("upper_word_share", None, 0.50),
    ("mean_line_words", 1.5, None),
)

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _count(items: Column, test) -> Column:
    return F.size(F.filter(items, test)).cast("long")


def _repeated_window_words(words: Column) -> Column:
    """Words lying in a three-word window that occurs at least twice in the text.

    Windows are sorted with their positions, so equal ones become neighbours; the positions
    they cover are then counted once each.
    """
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.concat_ws(" ", word, F.get(words, i + 1), F.get(words, i + 2)).alias("w"),
                                 i.alias("i")))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda window, k: (
            F.coalesce(F.get(ordered, k + 1)["w"] == window["w"], F.lit(False))
            | ((k > 0) & F.coalesce(F.get(ordered, F.greatest(k - 1, F.lit(0)))["w"] == window["w"], F.lit(False)))))
        positions = F.flatten(F.transform(repeated, lambda window: F.array(
            window["i"], window["i"] + 1, window["i"] + 2)))
        return F.size(F.array_distinct(positions)).cast("long")

    # A one-element transform names the sorted array, which is then computed once.
    return F.transform(F.array(F.sort_array(windows)), covered)[0]


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per document that the rules are stated over."""
    body = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(F.col(key).alias(key), body.alias("body")).select(
        key, "body",
        F.array_remove(F.split(F.translate("body", SPACES[1:], " " * 5), " "), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda line: F.translate(line, SPACES, "") != "").alias("lines"))
    words, lines = F.col("words"), F.col("lines")
    counted = parts.select(
        key, "words",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate("body", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(words).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        _count(words, lambda w: F.lower(w).isin(*STOP_WORDS)).alias("n_stop_words"),
        # Most letters have two cases, which is quicker to see than a class of characters.
        _count(words, lambda w: (F.lower(w) != F.upper(w)) | w.rlike(r"\p{L}")).alias("n_letter_words"),
        _count(words, lambda w: F.endswith(w, F.lit("!"))).alias("n_exclaimed_words"),
        _count(words, lambda w: (F.length(w) > 1) & (F.upper(w) == w) & (F.lower(w) != w)).alias("n_upper_words"))
    # Only looked at where stop words are rare, since it can't matter elsewhere.
    covered = F.when(F.col("n_stop_words") * 10 > F.col("n_words"), F.col("n_words")).otherwise(
        _count(words, lambda w: w.rlike(COVERED_LETTER)))
    return counted.select("*", covered.alias("n_covered_words")).drop("words")


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        # Null, which breaks no threshold, if most words are in scripts without listed stop words.
        "stop_word_share": F.when((2 * F.col("n_covered_words") >= words) | (F.col("n_letter_words") == 0), F.col("n_stop_words") / words),
        "dup_line_share": F.col("n_dup_lines") / lines,
        "letter_word_share": F.col("n_letter_words") / words,
        "exclaimed_word_share": F.col("n_exclaimed_words") / words,
        "upper_word_share": F.col("n_upper_words") / words,
        "mean_line_words": F.col("n_words") / lines,
    }


def compile_thresholds(thresholds=THRESHOLDS) -> Column:
    """One array column naming every threshold that a document breaks."""
    ratios = _ratios()
    broken = []
    for measure, low, high in thresholds:
        value = ratios[measure]
        test = F.lit(False)
        if low is not None:
            test = test | (value < low)
        if high is not None:
            test = test | (value > high)
        broken.append(F.when(F.coalesce(test, F.lit(False)), F.lit(measure)))
    return F.array_compact(F.array(*broken))


def apply_rules(docs: DataFrame, thresholds=THRESHOLDS, min_words: int = 50, max_repeat_percent: int = 50,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures, ``base_failed`` (too short or too repetitive), the broken thresholds and ``kept``."""
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (text_measures(docs, key, text)
            .select("*", base_failed.alias("base_failed"), compile_thresholds(thresholds).alias("broken_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))
