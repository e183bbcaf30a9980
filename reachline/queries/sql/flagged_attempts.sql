-- uses: clean_attempts
SELECT *, @valid(a) AS is_valid,
       outcome IS NOT DISTINCT FROM 'CONTACTO DIRECTO' AS is_direct,
       outcome IS NOT DISTINCT FROM 'CONTACTO INDIRECTO' AS is_indirect,
       outcome IS NOT DISTINCT FROM 'SMS' AS is_sms,
       outcome IS NOT DISTINCT FROM 'NO CONTACTO' AS is_no_contact,
       -- Besides the critical ones, the detailed results of a call that failed although the number may be good
       @is_critical(detail) OR coalesce(detail IN ('ABANDON', 'BUSY', 'CONGESTION', 'CORTAN LA LLAMADA',
           'EXITWITHTIMEOUT', 'NO ANSWER', 'NO CONTESTAN', 'SIN CONTACTO'), false) AS is_failure,
       @is_critical(detail) AS is_critical
FROM clean_attempts a
