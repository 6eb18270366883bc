-- An episode starts on each admission day that no earlier stay of the patient reaches.
-- uses: clean_admissions
WITH stays AS (
    SELECT mrd_no, d_o_a, d_o_d FROM clean_admissions WHERE mrd_no IS NOT NULL AND d_o_d >= d_o_a
), starts AS (
    SELECT DISTINCT mrd_no, d_o_a AS episode_start
    FROM stays s
    WHERE NOT EXISTS (FROM stays e WHERE e.mrd_no = s.mrd_no AND e.d_o_a < s.d_o_a AND e.d_o_d >= s.d_o_a)
)
SELECT s.mrd_no, episode_start, max(d_o_d) AS episode_end, count(*) AS stays,
    (episode_end - episode_start + 1)::BIGINT AS bed_days
FROM stays s ASOF JOIN starts e ON s.mrd_no = e.mrd_no AND d_o_a >= episode_start
GROUP BY s.mrd_no, episode_start
