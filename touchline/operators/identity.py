"""Identity resolution: cluster emails that may belong to one person, since the source has no customer ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from touchline.functions.text import email_local_part
from touchline.operators.components import connected_components
from touchline.operators.skew import skew_safe_join
from touchline.sources.scratch import materialize

SHARED_ADDRESS_THRESHOLD = 100


def customer_identity_clusters(
    staged_leads: DataFrame,
    conversions: DataFrame,
    shared_threshold: int = SHARED_ADDRESS_THRESHOLD,
) -> DataFrame:
    """Map each email to the smallest email in its cluster, along with the cluster size.

    Emails are linked if they have the same local part or appear with the same known lead. An email on more
    than ``shared_threshold`` leads is treated as a placeholder or broker address and excluded from linking.
    """
    lead_emails = staged_leads.select(
        "lead_id", "email", col("lead_id").isNotNull().alias("on_lead")
    )
    contract_emails = conversions.select(
        "lead_id", "email", lit(False).alias("on_lead")
    )
    lead_email_pairs = materialize(
        lead_emails.union(contract_emails)
        .groupBy("lead_id", "email")
        .agg(bool_or("on_lead").alias("on_lead"))
    )
    emails = materialize(
        lead_email_pairs.filter("email IS NOT NULL")
        .groupBy("email")
        .agg((count_if("on_lead") > shared_threshold).alias("is_shared"))
    )
    roots = connected_components(
        _build_name_edges(lead_email_pairs, emails.filter("is_shared"))
    )

    personal_emails = emails.filter("NOT is_shared").withColumn(
        "node", email_local_part("email")
    )
    email_roots = materialize(
        skew_safe_join(personal_emails, roots, ["node"]).select(
            "email", coalesce("root", "node").alias("root")
        )
    )
    clusters = email_roots.groupBy("root").agg(
        F.min("email").alias("cluster_email"), count("*").alias("cluster_size")
    )
    clustered_emails = skew_safe_join(
        email_roots, clusters.filter("cluster_size > 1"), ["root"]
    ).selectExpr(
        "email",
        "false AS is_shared",
        "coalesce(cluster_email, email) AS cluster_email",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
    return clustered_emails.union(
        emails.filter("is_shared").selectExpr("email", "is_shared", "email", "1L")
    )


def _build_name_edges(
    lead_email_pairs: DataFrame, shared_emails: DataFrame
) -> DataFrame:
    """Build a star graph for each known lead with multiple emails. Such leads are rare.

    Nodes are email local parts, so emails with the same local part need no edges.
    """
    leads = lead_email_pairs.groupBy("lead_id").agg(
        count("email").alias("addresses"), bool_or("on_lead").alias("is_known")
    )
    multi_email_leads = materialize(
        leads.filter("is_known AND addresses > 1").select("lead_id")
    )
    candidate_pairs = skew_safe_join(
        lead_email_pairs.filter("email IS NOT NULL"),
        multi_email_leads,
        ["lead_id"],
        "semi",
    )
    local_parts = materialize(
        skew_safe_join(candidate_pairs, shared_emails, ["email"], "anti").select(
            "lead_id", email_local_part("email").alias("name")
        )
    )
    hubs = local_parts.groupBy("lead_id").agg(F.min("name").alias("hub"))
    return skew_safe_join(local_parts, hubs, ["lead_id"], "inner").select("name", "hub")
