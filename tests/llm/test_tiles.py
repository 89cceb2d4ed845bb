from collections import defaultdict
from itertools import combinations

from gustline.llm.tiles import tile_groups
from tests.support import plan_text


def same_colour(panel, members):
    return members["colour"].to_numpy() == panel["colour"][0].as_py()


def test_tiles_and_cores_cover_all_pairs_and_large_uniform_group_skips_tiling(
    spark, scratch
):
    uniform = range(300)
    mixed = range(300, 400)
    small = range(400, 410)
    singleton = range(410, 411)
    groups = dict(enumerate((uniform, mixed, small, singleton)))
    rows = [
        (group, node, 1, int(node in mixed and node % 5 == 1))
        for group, nodes in groups.items()
        for node in nodes
    ]
    df = spark.createDataFrame(
        rows, "group long, node long, load long, colour long"
    ).coalesce(1)
    tiles, cores = tile_groups(
        df.drop("colour"), df.select("node", "colour"), 8, same_colour, scratch
    )

    core_nodes = sorted(row.node for row in cores.collect())
    assert core_nodes == [*uniform, *(node for node in mixed if node % 5 != 1)]
    nodes_by_tile = defaultdict(list)
    for row in tiles.collect():
        nodes_by_tile[row.group, row.low, row.high].append(row.node)
    assert {group for group, _, _ in nodes_by_tile} == {1, 2} and max(
        map(len, nodes_by_tile.values())
    ) <= 32
    covered_pairs = {
        pair
        for nodes in (core_nodes, *nodes_by_tile.values())
        for pair in combinations(sorted(nodes), 2)
    }
    assert all(
        covered_pairs.issuperset(combinations(nodes, 2)) for nodes in groups.values()
    )


def test_does_not_broadcast_members_derived_from_small_file(
    spark, scratch, written_plans
):
    nodes = scratch.stage(spark.range(40).selectExpr("id AS node", "id % 2 AS colour"))
    members = nodes.selectExpr(
        "node", "explode(sequence(0L, 3L)) AS group", "1L AS load"
    )
    tiling = tile_groups(members, nodes, 8, same_colour, scratch)
    assert not any(
        "Broadcast" in plan for plan in (*written_plans, *map(plan_text, tiling))
    )
