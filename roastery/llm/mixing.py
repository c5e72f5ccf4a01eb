"""Mix documents to target weights by iterative proportional fitting.

Word counts are summed per cell (one value of every axis). Cell weights are
raked to each axis' target shares in turn, never above what a cell has, and each document is drawn with its cell's share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastery.session import store_rows

#: Rounds of raking over all axes.
SWEEPS = 8
#: Cells of one axis value are summed and joined in so many parts, so that a value with many cells takes more than one task.
PARTS = 64

#: Scripts that put no white space between words.
UNSPACED = r"\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: Marks of unspaced texts that are no word of their own.
UNSPACED_MARKS = r"\u3001-\u3004\u3008-\u303F\uFF01-\uFF0F\uFF1A-\uFF20"

#: Subjects by their terms in English, German, French and Spanish; terms before the bar weigh 2, those after it 1.
SUBJECT_TERMS = {
    "health": """disease diseases patient patients hospital clinical symptoms vaccine krankheit krankheiten patienten krankenhaus impfung maladie maladies
        hôpital symptômes vaccin enfermedad enfermedades paciente pacientes síntomas vacuna | health doctor doctors treatment medicine medical blood
        gesundheit arzt ärzte behandlung santé médecin médecins traitement salud médico médicos tratamiento""",
    "law": """court plaintiff defendant statute lawsuit attorney gericht kläger gesetzbuch rechtsanwalt tribunal avocat jurisprudence demandado
        abogado jurisprudencia | law laws legal judge contract gesetz gesetze richter vertrag loi lois juge contrat ley leyes juez contrato""",
    "economy": """inflation economy investors shareholders gdp wirtschaft aktien anleger économie actionnaires investisseurs inflación economía inversores
        accionistas | market markets bank banks company price prices trade markt bank unternehmen preise handel marché banque entreprise prix
        mercado banco empresa precios comercio""",
    "technology": """software algorithm algorithms computer computers programming database rechner programmierung datenbank logiciel ordinateur algorithme
        ordenador algoritmo programación | data internet code network server daten netzwerk données réseau serveur datos red servidor""",
    "science": """physics chemistry molecule molecules quantum hypothesis physik chemie moleküle quanten physique chimie molécules quantique física química
        moléculas cuántica | science research experiment energy theory wissenschaft forschung energie theorie recherche énergie théorie ciencia
        investigación energía teoría""",
    "sport": """football championship tournament olympic striker goalkeeper fußball meisterschaft turnier torwart championnat tournoi gardien fútbol
        campeonato torneo portero | team match player players coach league mannschaft spiel spieler trainer équipe joueur joueurs entraîneur
        equipo partido jugador jugadores entrenador""",
    "politics": """parliament election elections senator minister bundestag wahlen parlament abgeordnete parlement élections sénateur ministre
        elecciones parlamento senador ministro | government president party vote regierung präsident partei gouvernement président parti
        gobierno presidente partido voto""",
    "food": """recipe tablespoon teaspoon flour simmer rezept esslöffel teelöffel mehl recette cuillère farine receta cucharada harina
        | cook butter sugar salt oven kochen zucker salz ofen cuire beurre sucre sel four cocinar mantequilla azúcar sal horno""",
}
#: A text has a subject if its terms weigh so much in all and so much per word.
SUBJECT_WEIGHT, SUBJECT_DENSITY = 4, 0.02

#: Kinds of text by pattern, tried in this order for texts without a subject; one that matches none is prose.
KIND_PATTERNS = {
    "licensing": r"(?i)\b(licen[sc]ed?|copyright|all rights reserved)\b",
    "contact": r"(?<=[\w.])@[\w.]+\.\w|\+\d[\d ()-]{7,}",
    "tabular": r"\|[^|\n]*\|",
}


def _subject_weights() -> dict[str, dict[int, list[str]]]:
    """The terms of each subject by weight; those with a first vowel or h also behind a French article."""
    found = {}
    for subject, terms in SUBJECT_TERMS.items():
        found[subject] = {weight: [f"{article}{term}" for term in part.split() for article in ("", *("l'", "d'", "l’", "d’") * (term[0] in "aeiouhéêô"))]
                          for weight, part in zip((2, 1), terms.split("|"))}
    return found


def topic_of(text: Column, words: Column) -> Column:
    """The subject whose terms weigh most among all words of a text, or else its kind by the patterns above."""
    subjects = _subject_weights()
    plain = lambda word: F.btrim(F.lower(word), F.lit(".,;:!?()[]\"'“”„«»¿¡*_"))
    every = sorted({term for weights in subjects.values() for terms in weights.values() for term in terms})
    hits = F.transform(F.filter(words, lambda word: plain(word).isin(every)), plain)
    weigh = lambda weights: lambda total, term: total + reduce(
        lambda rest, weight: F.when(term.isin(weights[weight]), weight).otherwise(rest), weights, F.lit(0))
    # Structs compare by weight first; the negative place lets the first subject win a tie.
    best = lambda found: F.array_max(F.array(*(
        F.struct(F.aggregate(found, F.lit(0), weigh(weights)).alias("weight"), F.lit(-k).alias("place"), F.lit(subject).alias("subject"))
        for k, (subject, weights) in enumerate(subjects.items()))))
    top = F.get(F.transform(F.array(hits), lambda found: F.when(F.size(found) > 1, best(found))), F.lit(0))
    kind = F.lit("prose")
    for name, pattern in reversed(KIND_PATTERNS.items()):
        kind = F.when(text.rlike(pattern), name).otherwise(kind)
    told = lambda x: F.when((x["weight"] >= SUBJECT_WEIGHT) & (x["weight"] >= SUBJECT_DENSITY * F.size(words)), x["subject"])
    return F.coalesce(F.get(F.transform(F.array(top), told), F.lit(0)), kind)


def describe_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words and, unless there is one, topic, both taken from the whole text.

    Words stand between white space of any kind. In scripts without spaces
    every character counts as one. A null or blank text has none.
    """
    text = F.coalesce("text", F.lit(""))
    docs, words = docs.withColumn("_words", F.split(text, r"(?U)\s+")), F.col("_words")
    ends = (F.get(words, F.lit(0)) == "").cast("int") + (F.element_at(words, -1) == "").cast("int")
    unspaced = (F.octet_length(text) > F.length(text)) & text.rlike(r"[\u0E00-\u17FF\u3001-\x{3FFFF}]")
    single = F.regexp_count(text, F.lit(rf"(?U)[{UNSPACED}]|[^\s{UNSPACED}{UNSPACED_MARKS}]+"))
    docs = docs if "topic" in docs.columns else docs.withColumn("topic", topic_of(text, words))
    return docs.withColumn("n_words", F.when(unspaced, single).otherwise(F.greatest(F.size(words) - ends, F.lit(0)))).drop("_words")


def _with_sum(cells: DataFrame, axis: str, of: str, name: str) -> DataFrame:
    """``cells`` with the sum of column ``of`` over all cells that share their value of ``axis``."""
    sums = cells.groupBy(axis, "_part").agg(F.sum(of).alias("_own"))
    sums = sums.select(axis, "_part", F.sum("_own").over(Window.partitionBy(axis)).alias(name))
    return cells.join(sums, [axis, "_part"])


def rake(cells: DataFrame, axes: dict[str, float], keep: float) -> DataFrame:
    """``cells`` (axis values, none of them null, and words) with ``weight``: the words to draw from each, in all about ``keep`` of them.

    ``axes`` gives each axis' smoothing: a value's target share is in
    proportion to its words to that power, so 1 keeps shares and 0 makes them
    equal. Values that can't fill their target give all they have. Every value
    has its own target, however few words it has.
    """
    names = cells.columns
    cells = store_rows(cells.withColumn("_part", F.pmod(F.xxhash64(*axes), F.lit(PARTS))), "mix")
    for axis in axes:
        cells = _with_sum(cells, axis, "words", f"_held_{axis}")
    cells = store_rows(cells, "mix")
    sizes = [F.sum(F.pow(f"_held_{axis}", F.lit(smoothing)) * F.col("words") / F.col(f"_held_{axis}")).alias(f"_sizes_{axis}")
             for axis, smoothing in axes.items()]
    cells = cells.crossJoin(F.broadcast(cells.agg(F.sum("words").alias("_all"), *sizes)))
    wanted = [(F.pow(f"_held_{axis}", F.lit(smoothing)) * F.lit(keep) * F.col("_all") / F.col(f"_sizes_{axis}")).alias(f"_want_{axis}")
              for axis, smoothing in axes.items()]
    cells = cells.select(*names, "_part", (F.col("words") * F.lit(keep)).alias("weight"), *wanted)
    for _ in range(SWEEPS):
        for axis in axes:
            cells = _with_sum(cells, axis, "weight", "_now")
            cells = cells.withColumn("weight", F.least("words", F.col("weight") * F.col(f"_want_{axis}") / F.col("_now"))).drop("_now")
        cells = store_rows(cells, "mix")
    return cells.select(*names, "weight")


def mix_documents(docs: DataFrame, axes: dict[str, float], keep: float = 0.5, seed: int = 17) -> DataFrame:
    """A sample of the documents, with about ``keep`` of their words, whose axis shares meet their targets.

    ``axes`` names columns and their smoothing. Adds what describe_documents
    does, unless ``docs`` has been through it, and share_drawn, the probability with which the document was
    drawn; its inverse weighs it back to the whole. The draw is a hash of
    doc_id, so repeated runs and repeated rows agree. Nulls form a group of
    their own; rows without an id are drawn by their text. Documents without a
    word are not drawn. A column share_drawn that ``docs`` has is replaced.
    """
    docs = docs.drop("share_drawn")
    if not {"n_words", "topic"} <= {*docs.columns}:
        docs = store_rows(describe_documents(docs), "mix")  # texts are read once for the sums and the draw
    keys = {f"_axis{k}": F.coalesce(F.concat(F.lit("="), F.col(axis).cast("string")), F.lit("none")) for k, axis in enumerate(axes)}
    docs = docs.withColumns(keys)
    cells = docs.where("n_words > 0").groupBy(*keys).agg(F.sum("n_words").cast("double").alias("words"))
    shares = rake(cells, dict(zip(keys, axes.values())), keep).select(*keys, (F.col("weight") / F.col("words")).alias("share_drawn"))
    other = F.when(F.col("doc_id").isNull(), F.xxhash64("text" if "text" in docs.columns else "n_words"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), *([other] if docs.schema["doc_id"].nullable else [])), 11) / F.lit(2.0**53)
    return docs.join(shares, [*keys]).where((F.col("n_words") > 0) & (draw < F.col("share_drawn"))).drop(*keys)
