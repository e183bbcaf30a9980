-- Detailed results which say that the number itself is dead or wrong
coalesce($value IN ('FAILED', 'FDS/NE', 'IVR FALLIDA', 'NRO. NO PERTENECE', 'TELEFONO APAGADO'), false)
