"""Session settings that keep a task's share of large tables small."""

from verdant.session import fit_shuffles

FILES, SHUFFLES = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_tasks_read_little_of_stored_tables_at_once(spark):
    session = spark.newSession()
    fit_shuffles(session, 1)
    assert session.conf.get(FILES) == session.conf.get(SHUFFLES) == "16m"


def test_sizes_that_the_session_names_are_kept(spark):
    session = spark.newSession()
    session.conf.set(FILES, "8m")
    fit_shuffles(session, 1)
    assert session.conf.get(FILES) == "8m"
