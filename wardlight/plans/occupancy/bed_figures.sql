-- The usable figure of the bed roster that was entered last for each ward and day.
SELECT ward, valid_from, arg_max(staffed_beds, row_ord) AS staffed_beds
FROM ward_beds
WHERE ward IS NOT NULL AND valid_from IS NOT NULL AND staffed_beds >= 0
GROUP BY ALL
