@verdict($value) IN ('mobile', 'capital', 'regional')
