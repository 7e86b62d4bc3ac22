"""Finding who is behind unattributed tickets: aliases and mistyped forms of known emails.

Unknown and known addresses are never compared one by one. Two texts are one
edit apart only if they become equal once a character is taken out of the longer
one, or out of both. Every address is therefore written in all these forms, one more
than it has characters, and addresses with an equal form are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.text import trim_lower
from deskpulse.operators.identity import INVESTOR, RELATIONSHIP_MANAGER
from deskpulse.operators.staging import sql_lower, sql_trim, STAGING_CTES_SQL
from deskpulse.session import written_once

ALIAS, TYPO = "alias", "typo"

# Text before the first "+", and from the last "@" behind it.
_TAGGED = r"(?s)^([^+]*)\+.*(@[^@]*)$"


def known_emails(stg_investors: DataFrame, stg_rms: DataFrame) -> DataFrame:
    """Each known email once, with who holds it; an investor comes before a relationship manager."""
    held = stg_investors.select("email", F.lit(True).alias("investor")).unionByName(stg_rms.select("email", F.lit(False).alias("investor")))
    held = held.where("email IS NOT NULL").groupBy("email").agg(F.max("investor").alias("investor"))
    return held.select("email", F.when(F.col("investor"), INVESTOR).otherwise(RELATIONSHIP_MANAGER).alias("candidate_type"))


def _forms(addresses: DataFrame, column: str, key: str) -> DataFrame:
    """Hashes of each address as it is and with each character taken out, next to the hash of the address."""
    c = F.col(column)
    places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))
    cut = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))))
    return addresses.select(F.xxhash64(c).alias(key), F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(c)), cut))).alias("form"))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of a ``requester_email`` of ``left`` and an ``email`` of ``right`` that one inserted, deleted or replaced character sets apart.

    Only hashes travel with the forms; the addresses join them again where forms are equal.
    """
    # Spark takes the forms for no larger than the addresses, and would broadcast far too many of them.
    forms = _forms(left, "requester_email", "requester").hint("merge")
    fitting = forms.join(_forms(right, "email", "known"), "form").select("requester", "known").distinct()
    pairs = fitting.join(left.select("requester_email", F.xxhash64("requester_email").alias("requester")), "requester")
    pairs = pairs.join(right.select("email", F.xxhash64("email").alias("known")), "known").select("requester_email", "email")
    # Forms may also be equal by taking out characters at different places, or by equal hashes.
    return pairs.where(F.levenshtein("requester_email", "email") == 1).distinct()


def unknown_requester_candidates(tickets: DataFrame, stg_investors: DataFrame, stg_rms: DataFrame) -> DataFrame:
    """Known emails that unknown requester addresses probably stand for.

    ``tickets`` has raw ``requester_email`` and ``ticket_id``, from any number of exports.
    An ``alias`` equals a known email once its ``+`` part is taken out, a ``typo`` is one
    character away from one. ``tickets`` counts distinct ticket ids of the address.
    """
    known = known_emails(stg_investors, stg_rms)
    sent = tickets.select(trim_lower("requester_email").alias("requester_email"), "ticket_id").where("requester_email IS NOT NULL")
    # One row per address before any join, so that busy senders weigh nothing in it.
    addresses = sent.groupBy("requester_email").agg(F.countDistinct("ticket_id").alias("tickets"))
    unknown = addresses.join(known.select(F.col("email").alias("requester_email")), "requester_email", "left_anti")
    unknown = written_once(unknown, "unknown-requesters")
    tagged = F.when(F.col("requester_email").rlike(_TAGGED), F.regexp_replace("requester_email", _TAGGED, "$1$2"))
    aliases = unknown.select("requester_email", tagged.alias("email")).join(known.select("email"), "email")
    typos = one_edit_apart(unknown.select("requester_email"), known.select("email"))
    found = aliases.select("requester_email", "email", F.lit(ALIAS).alias("evidence")).unionByName(typos.withColumn("evidence", F.lit(TYPO)))
    # "alias" sorts before "typo" and wins where both hold.
    found = found.groupBy("requester_email", "email").agg(F.min("evidence").alias("evidence"))
    joined = found.join(unknown, "requester_email").join(known, "email")
    return joined.select("requester_email", F.col("email").alias("candidate_email"), "evidence", "candidate_type", "tickets")


# Reference SQL (DuckDB): every unknown address against every known email.
UNKNOWN_REQUESTER_CANDIDATES_SQL = f"""WITH {STAGING_CTES_SQL},
senders AS (
  SELECT {sql_lower(sql_trim('requester_email'))} AS address, count(DISTINCT ticket_id) AS tickets
  FROM (SELECT requester_email, ticket_id FROM freshdesk_tickets UNION ALL SELECT requester_email, ticket_id FROM ticket_exports)
  WHERE requester_email IS NOT NULL GROUP BY 1
),
people AS (
  SELECT email, min(kind) AS kind FROM (
    SELECT email, 'investor' AS kind FROM stg_investors UNION ALL
    SELECT email, 'relationship_manager' FROM stg_relationship_managers) WHERE email IS NOT NULL GROUP BY email
),
strangers AS (
  SELECT *, CASE WHEN instr(address, '+') > 0 AND contains(substr(address, instr(address, '+')), '@')
                 THEN split_part(address, '+', 1) || '@' || list_last(string_split(address, '@')) END AS untagged
  FROM senders WHERE address NOT IN (SELECT email FROM people)
)
SELECT address AS requester_email, email AS candidate_email, CASE WHEN untagged = email THEN 'alias' ELSE 'typo' END AS evidence,
       kind AS candidate_type, tickets
FROM strangers JOIN people ON untagged = email
  OR (abs(length(address) - length(email)) <= 1 AND levenshtein(address, email) = 1)"""
