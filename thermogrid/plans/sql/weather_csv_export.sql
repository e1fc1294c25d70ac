-- The raw weather as read back from a ';'-separated text export: every value text, empty text read as NULL.
SELECT nullif(LAMBX, '') AS LAMBX, nullif(LAMBY, '') AS LAMBY, nullif(DATE, '') AS DATE, nullif(T_Q, '') AS T_Q,
       nullif(TINF_H_Q, '') AS TINF_H_Q, nullif(TSUP_H_Q, '') AS TSUP_H_Q, nullif(FF_Q, '') AS FF_Q,
       nullif(PRELIQ_Q, '') AS PRELIQ_Q, nullif(HU_Q, '') AS HU_Q, nullif(PRENEI_Q, '') AS PRENEI_Q,
       nullif(ETP_Q, '') AS ETP_Q, nullif(SSI_Q, '') AS SSI_Q
FROM weather_grid_raw
