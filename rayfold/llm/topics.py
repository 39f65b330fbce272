"""Coarse keyword-based topic classification for corpora without a topic column."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    concat,
    element_at,
    lit,
    size,
    split,
    transform,
)

DEFAULT_TOPIC = "general"

# Lowercase keywords for each topic, in English, German, French and Spanish.
KEYWORDS = {
    "finance": "bank invoice investment loan tax aktie kredit steuer banque impôt prêt banco impuesto préstamo",
    "health": "diagnosis disease patient symptom therapy arzt krankheit maladie médecin enfermedad paciente",
    "legal": "copyright court law license licensed gesetz lizenz urheberrecht licence tribunal ley licencia",
    "science": "experiment hypothesis physics research theorem forschung recherche théorème investigación",
    "software": "api compiler database password server token datenbank passwort logiciel serveur contraseña",
    "web": "com email http https website www webseite courriel correo",
}


def classify_topic(words: Column, keywords: Mapping[str, str] = KEYWORDS) -> Column:
    """Return the topic with the most distinct keyword matches in the lowercase `words`.

    Ties go to the first topic listed. Returns `general` if no keyword matches.
    """
    keyword_arrays = {topic: split(lit(text), " ") for topic, text in keywords.items()}

    def select_best_topic(matches: Column) -> Column:
        counts = array(
            lit(0),
            *(
                size(array_intersect(matches, terms))
                for terms in keyword_arrays.values()
            )
        )
        return element_at(
            lit([DEFAULT_TOPIC, *keyword_arrays]),
            array_position(counts, array_max(counts)).cast("int"),
        )

    # Bind the matched keywords to a lambda variable so that `words` is scanned once rather than once per topic.
    return transform(
        array(array_intersect(words, concat(*keyword_arrays.values()))),
        select_best_topic,
    )[0]
