"""Cluster employees into talent pools by their skills."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, desc, explode, lit, size, sort_array

from rostermark.catalog import query
from rostermark.operators.joins import filter_known_keys
from rostermark.operators.lists import with_each_item
from rostermark.skills.demand import staff_skills
from rostermark.sources.inputs import Inputs
from rostermark.sources.scratch import materialise_to_scratch


def _build_skill_vectorizer(profiles: DataFrame) -> CountVectorizerModel:
    """Build a binary vectorizer with one ``features`` index per term in ``profiles``, in deterministic order."""
    term_counts = (
        profiles.select(explode("traits").alias("term")).groupBy("term").count()
    )
    terms = [row.term for row in term_counts.orderBy(desc("count"), "term").collect()]
    return CountVectorizerModel.from_vocabulary(
        terms, inputCol="traits", outputCol="features", binary=True
    )


def cluster_talent_pools(
    employees: DataFrame, vocabulary: DataFrame, num_clusters: int = 20, seed: int = 42
) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each employee with a vocabulary skill, using binary skill vectors.

    Centroids are fitted on the distinct vectors, weighted by employee count.
    """
    exploded_skills = with_each_item(staff_skills(employees), "skills", "term")
    employee_skills = (
        filter_known_keys(exploded_skills, vocabulary, "term")
        .groupBy("employee_id")
        .agg(collect_list("term").alias("traits"))
    )
    employee_skills = materialise_to_scratch(
        employee_skills, "staff-skills"
    ).withColumn("skill_count", size("traits"))
    if employee_skills.isEmpty():
        return employee_skills.select(
            "employee_id", "skill_count", lit(0).alias("cluster_id")
        )
    profiles = materialise_to_scratch(
        employee_skills.groupBy(sort_array("traits").alias("traits")).count(),
        "skill-profiles",
    )
    vectorizer = _build_skill_vectorizer(profiles)
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=15,
        tol=0.01,
        weightCol="count",
        predictionCol="cluster_id",
    )
    model = kmeans.fit(vectorizer.transform(profiles))
    return model.transform(vectorizer.transform(employee_skills)).select(
        "employee_id", "skill_count", "cluster_id"
    )


@query
def cluster_staff_by_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into 20 talent pools by their skills, regardless of job title."""
    inputs = Inputs(spark, data_dir)
    return cluster_talent_pools(inputs.employees, inputs.skill_terms)
