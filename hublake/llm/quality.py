"""Line-first quality rules.

Rules judge each line of a document first: one for punctuation (decorated words),
one for navigation (menus, in a line or with a line for each entry) and one for
boilerplate (phrases of four languages). Lines that fail are removed, and a document that
loses too much of its text this way is rejected. Word statistics of the whole
text reject documents that are too short or mostly repeated phrases.

Everything is row-local column expressions: one pass over the text, no shuffle
and no Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hublake.llm.text import words

# Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

# Marks that decorate words when doubled at their end (SALE!! NOW***), or fill a line on their own.
MARKS = r"#*$%&!?<>~_^|"
RULES = MARKS + r"=+\-·•"
# Marks that separate menu entries when they stand alone.
SEPARATORS = "|»·›•>"
# Entries have so many words at most, and so many in a row, or lines of one each, make a menu.
ENTRY_WORDS = 3
BAR_ENTRIES = 3
MENU_LINES = 5

# Labels of links that say nothing about a page, by language. A line made of them only is boilerplate.
LINK_LABELS = {
    "en": ("privacy policy", "terms of service", "terms of use", "cookie settings", "skip to content",
           "back to top", "contact us", "read more"),
    "de": ("datenschutz", "datenschutzerklärung", "impressum", "nutzungsbedingungen", "cookie-einstellungen",
           "zum inhalt springen", "nach oben", "kontakt", "weiterlesen"),
    "fr": ("mentions légales", "politique de confidentialité", "conditions d'utilisation", "gérer les cookies",
           "aller au contenu", "haut de page", "nous contacter", "lire la suite"),
    "es": ("aviso legal", "política de privacidad", "términos de uso", "condiciones de uso",
           "configuración de cookies", "ir al contenido", "volver arriba", "leer más"),
}
# Statements that sites repeat on their pages, by language. A short line with one of them is boilerplate.
SITE_STATEMENTS = {
    "en": ("all rights reserved", "site uses cookies", "accept all cookies", "we use cookies to",
           "enable javascript", "subscribe to our newsletter"),
    "de": ("alle rechte vorbehalten", "website verwendet cookies", "alle cookies akzeptieren",
           "wir verwenden cookies", "aktivieren sie javascript", "newsletter abonnieren"),
    "fr": ("tous droits réservés", "site utilise des cookies", "accepter tous les cookies",
           "nous utilisons des cookies", "activer javascript", "abonnez-vous à notre newsletter"),
    "es": ("todos los derechos reservados", "sitio utiliza cookies", "sitio web utiliza cookies",
           "aceptar todas las cookies", "utilizamos cookies", "activar javascript", "suscríbete a nuestro boletín"),
}
# Longer lines are text, whatever phrase they hold.
BOILERPLATE_CHARS = 300

# The largest share of its characters that a document may lose with its lines.
MAX_LOST_TEXT = 0.5

# Whole-text limits: fewest words, and the largest share of repeated words.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _decorated(line: Column) -> Column:
    """Punctuation rule: marks alone, or at least two words, and half of all, that end in doubled marks."""
    doubled = F.regexp_count(line, F.lit(rf"([{MARKS}])\1(?=[.,;:]?(?!\S))"))
    return (((doubled >= 2) & (doubled * 2 >= F.size(words(line))))
            | (line.rlike(rf"^[\s{RULES}]+$") & (F.length(F.trim(line)) >= 3)))


def _menu_bar(line: Column) -> Column:
    """Navigation rule for one line: short entries between separators. Table rows start with one and stay."""
    between = F.regexp_count(line, F.lit(rf"(?<=\s)[{SEPARATORS}](?=\s)"))
    return ((between >= BAR_ENTRIES - 1) & ~F.ltrim(line).startswith("|")
            & (F.size(words(line)) - between <= (between + 1) * ENTRY_WORDS))


def _in_menu(lines: Column) -> Column:
    """Navigation rule over lines: 'x' for each line of a run of capitalised entries without end marks."""
    entry = rf"^\s*\p{{Lu}}\S*(?:[ \t]+\S+){{0,{ENTRY_WORDS - 1}}}(?<=[\p{{L}}\p{{N}}])\s*$"
    kinds = F.array_join(F.transform(lines, lambda line: F.when(line.rlike(entry), "m").otherwise(".")), "")
    near = "|".join(f"(?<=m{{{i}}})m(?=m{{{MENU_LINES - 1 - i}}})" for i in range(MENU_LINES))
    return F.split(F.regexp_replace(kinds, near, "x"), "")


def _boilerplate(line: Column) -> Column:
    """Boilerplate rule: a short line of link labels only, or with a statement that sites repeat."""
    labels = "|".join(sorted((x for of in LINK_LABELS.values() for x in of), key=len, reverse=True))
    gap = r"[^\p{L}\p{N}]"
    lower = F.lower(line)
    found = lower.rlike(rf"^{gap}*(?:(?:{labels})(?:{gap}+|$))+$")
    for phrase in (x for of in SITE_STATEMENTS.values() for x in of):
        found = found | lower.contains(phrase)
    return (F.length(line) <= BOILERPLATE_CHARS) & found


def passing_lines(lines: Column) -> Column:
    """The lines that the punctuation, navigation and boilerplate rules leave, in order."""
    def passing(line: Column, menu: Column) -> Column:
        return F.when(~((menu == "x") | _decorated(line) | _menu_bar(line) | _boilerplate(line)), line)

    return F.filter(F.zip_with(lines, _in_menu(lines), passing), lambda line: line.isNotNull())


def _window_keys(hashes: str, high: str) -> Column:
    """One sorted number per three-word window: its hash, whose low bits hold its position.

    ``hashes`` has one number per word. ``high`` masks all bits but as many as
    the positions of this text need. The two words without a full window after them
    are left out.
    """
    return F.expr(f"""
        sort_array(transform(slice({hashes}, 1, greatest(size({hashes}) - 2, 0)),
            (x, i) -> (xxhash64(x, get({hashes}, i + 1), get({hashes}, i + 2)) & {high}) | i))""")


def _repeated_words(keys: str, high: str) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Sorting put equal windows side by side, so no window is compared with all others.
    """
    return F.expr(f"""
        size(array_distinct(flatten(transform(
            filter({keys}, (x, j) -> ((x ^ get({keys}, j + 1)) & {high}) = 0
                                  or ((x ^ get({keys}, j - 1)) & {high}) = 0),
            x -> array(x & ~{high}, (x & ~{high}) + 1, (x & ~{high}) + 2)))))""").cast("long")


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics, the cleaned text and the verdict to every document.

    New columns, in a struct named ``quality`` so that none of the input's own
    columns can clash: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``lost_chars`` (characters of removed lines),
    ``clean_text`` (the lines that remain), ``base_failed`` and ``kept``.

    A null or empty text has no words, fails the length limit and is not kept;
    its ``clean_text`` is empty. Repeated rows are judged alike.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(F.struct(*own).alias("doc"), body.alias("t"),
                        words(body).alias("w"), F.split(body, "\n").alias("lines"),)
    sized = split.select(
        "doc", "t", "w", "lines",
        F.size("w").alias("n"), F.transform("w", lambda word: F.xxhash64(word)).alias("hashes"),
        F.expr("-shiftleft(1L, length(bin(size(w))))").alias("high"))
    counted = sized.select(
        "doc", "t", "w", "lines", "n", "high", _window_keys("hashes", "high").alias("keys"),
        F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("filled"),
        passing_lines(F.col("lines")).alias("good"))
    measured = counted.select(
        "doc", F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("t", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        _repeated_words("keys", "high").alias("n_repeat_words"),
        F.length(F.array_join("lines", "")).cast("long").alias("chars"),
        F.length(F.array_join("good", "")).cast("long").alias("good_chars"),
        F.array_join("good", "\n").alias("clean_text"))
    # Observing a count also keeps the optimizer from moving a later filter on the
    # verdict below this step, which would compute every statistic again per word.
    measured = measured.observe(f"judged-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("documents"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))
    lost = F.col("chars") - F.col("good_chars")
    verdict = measured.select(
        "doc", F.struct(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            lost.alias("lost_chars"), "clean_text", failed.alias("base_failed"),
            (~failed & (lost <= F.col("chars") * MAX_LOST_TEXT)).alias("kept")).alias("quality"))
    return verdict.select("doc.*", "quality")


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, with failing lines removed; same columns as ``docs``.

    ``n_chars``, where present, follows the cleaned text.
    """
    judged = judge_documents(docs.withColumnRenamed("quality", "_own_quality"))
    kept = judged.filter("quality.kept").withColumn("text", F.col("quality.clean_text"))
    if "n_chars" in docs.columns:
        changed = F.col("quality.lost_chars") > 0
        kept = kept.withColumn("n_chars", F.when(
            changed, F.length("text").cast(docs.schema["n_chars"].dataType)
        ).otherwise(F.col("n_chars")))
    return kept.drop("quality").withColumnRenamed("_own_quality", "quality").select(*docs.columns)
