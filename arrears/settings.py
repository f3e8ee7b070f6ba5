"""Size thresholds for choosing execution strategies. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

# Minimum row count for a hot key. Keys with fewer rows aren't worth splitting across tasks.
HOT_KEY_ROWS = IntSetting("spark.arrears.hotKeyRows", 40_000)

# Maximum row count for broadcasting a narrow table of known size.
BROADCAST_ROWS = IntSetting("spark.arrears.broadcastRows", 1_000_000)

# Target number of rows per task when repartitioning a table based on its size.
TASK_ROWS = IntSetting("spark.arrears.taskRows", 500_000)

# Maximum number of remaining edges for a graph computation to finish in a single task.
TASK_EDGES = IntSetting("spark.arrears.taskEdges", 500_000)

# Maximum number of group members for which a single task generates all pairs.
PAIR_BLOCK_SIZE = IntSetting("spark.arrears.pairBlock", 256)

# Maximum number of concurrent JDBC connections per database table.
JDBC_CONNECTIONS = IntSetting("spark.arrears.jdbc.connections", 8)
