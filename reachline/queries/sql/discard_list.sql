-- uses: pair_states
SELECT @padded(customer_id) AS dni, phone, 'Exceso de gestiones negativas reincidentes' AS motivo
FROM pair_states WHERE dialer_state = 'discarded'
