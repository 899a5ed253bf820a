SELECT ein, tax_year, scenario, -shocked_net AS deficit, recovery_years FROM stress_test_results WHERE shocked_net < 0
