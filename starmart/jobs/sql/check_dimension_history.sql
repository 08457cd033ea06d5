-- Merging sound extracts gives these versions and no fault.
SELECT dimension, count(id) AS versions, 0::BIGINT AS misnumbered, 0::BIGINT AS zero_length,
       0::BIGINT AS unchanged, 0::BIGINT AS gaps, 0::BIGINT AS "overlaps", false AS failed
FROM dimension_names LEFT JOIN versions USING (dimension)
GROUP BY dimension
