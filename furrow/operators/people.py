"""Entity resolution of employee records: records that share an identity number or bank account are one person.

The link graph is bipartite - employee ids on one side, identifier values on the other - so a value shared by
many records adds one edge per record instead of all pairs. Connected components come from min-label propagation
over that graph: every id starts with its own label, each identifier takes the smallest label of its ids, each id
takes the smallest label of its identifiers, until nothing changes. Both steps are partial aggregates, so a hot
identifier is combined map-side. The loop cuts lineage each round with a reliable checkpoint in the session's
checkpoint folder, so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.text import is_blank


def identifier_edges(employees: DataFrame) -> DataFrame:
    """(employee_id, attr) for every non-blank identity number or bank account, each pair once."""
    ident = F.when(~is_blank(F.col("id_number")), F.concat(F.lit("n:"), F.col("id_number")))
    acct = F.when(~is_blank(F.col("bank_account")), F.concat(F.lit("a:"), F.col("bank_account")))
    e = employees.select("employee_id", F.explode(F.array(ident, acct)).alias("attr"))
    return e.where(F.col("attr").isNotNull() & F.col("employee_id").isNotNull()).distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, over a bipartite node-attribute edge list.

    ``nodes`` has ``employee_id``; ``edges`` has ``employee_id`` and ``attr``. Each round propagates the smallest
    label across identifiers, then jumps pointers (an id takes the label of its label, which lies in the same
    component), so a long chain of linked records converges in about log(diameter) rounds instead of diameter.
    Runs until no label changes; labels only decrease, so it always ends.
    """
    labels = nodes.select("employee_id", F.col("employee_id").alias("label")).checkpoint()
    while True:
        attr_label = edges.join(labels, "employee_id").groupBy("attr").agg(F.min("label").alias("label"))
        cand = edges.join(attr_label, "attr").groupBy("employee_id").agg(F.min("label").alias("cand"))
        step = labels.join(cand, "employee_id", "left").select(
            "employee_id",
            F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label"),
            F.col("label").alias("_old"),
        )
        hop = step.select(F.col("employee_id").alias("label"), F.col("label").alias("_hop"))
        nxt = step.join(hop, "label", "left").select(
            "employee_id",
            F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"),
            "_old",
        )
        nxt = nxt.withColumn("_moved", F.col("label") < F.col("_old")).drop("_old").checkpoint()
        moved = nxt.where(F.col("_moved")).limit(1).count()
        labels = nxt.drop("_moved")
        if moved == 0:
            return labels


def person_clusters(employees: DataFrame) -> DataFrame:
    """Each employee id with its cluster (smallest id in the cluster) and the cluster's size."""
    nodes = employees.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    labels = connected_labels(nodes, identifier_edges(employees).checkpoint())
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "employee_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


PERSON_CLUSTERS_SQL = """
with recursive e as (
  select distinct employee_id, 'n:' || id_number as attr from employees
  where employee_id is not null and id_number is not null and trim(id_number) <> ''
  union
  select distinct employee_id, 'a:' || bank_account from employees
  where employee_id is not null and bank_account is not null and trim(bank_account) <> ''),
pairs as (select distinct a.employee_id as x, b.employee_id as y from e a join e b using (attr)),
reach(x, y) as (select x, y from pairs union select r.x, p.y from reach r join pairs p on r.y = p.x),
nodes as (select distinct employee_id from employees where employee_id is not null),
c as (
  select n.employee_id, least(n.employee_id, coalesce(min(r.y), n.employee_id)) as cluster_id
  from nodes n left join reach r on r.x = n.employee_id group by n.employee_id)
select employee_id, cluster_id, cast(count(*) over (partition by cluster_id) as bigint) as cluster_size from c
"""
