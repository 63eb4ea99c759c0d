['step', 'type', 'amount', 'nameorig', 'oldbalanceorg', 'newbalanceorig',
 'namedest', 'oldbalancedest', 'newbalancedest', 'isfraud', 'isflaggedfraud']
