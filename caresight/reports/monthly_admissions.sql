-- Admissions per month and contract.  Parameters: date_from and date_to (both days count), contracts (ids parted by commas).
SELECT contract_id,
       CAST(trunc(date_start, 'MM') AS DATE) AS month,
       count(*) AS n_encounters,
       count(DISTINCT patient_id) AS n_patients
FROM encounters
WHERE date_start >= CAST(:date_from AS DATE)
  AND date_start < date_add(CAST(:date_to AS DATE), 1)
  AND array_contains(transform(split(:contracts, ','), id -> try_cast(trim(id) AS INT)), contract_id)
GROUP BY contract_id, CAST(trunc(date_start, 'MM') AS DATE)
