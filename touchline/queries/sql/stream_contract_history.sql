select * from contract_history
